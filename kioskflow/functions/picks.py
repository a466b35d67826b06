"""Picking and wrapping metrics for a single line item."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kioskflow.rules import DispatchRules

GRAMS_PER_KG = 1000


def canonical_item() -> Column:
    """Return the main item id of an `issues` row (not resolved recursively), or else its own id."""
    return F.coalesce("main_item_id", "item_id")


def weight_kg(copies: Column, weight_g: Column) -> Column:
    return copies * weight_g / GRAMS_PER_KG


def pick_columns(
    copies: Column, pack_size: Column, weight_g: Column, rules: DispatchRules
) -> dict[str, Column]:
    """Split a line item into whole packs and loose copies, and compute its item and film weights.

    Packs and loose copies are picked separately, so a line needs at most one pick of each type. An
    issue without a pack size needs no picks. For returns, packs round towards negative infinity and
    loose copies keep the sign of the line.
    """

    def zero_if_no_pack_size(value: Column) -> Column:
        return F.when(pack_size != 0, value).otherwise(0)

    def count_picks(quantity: Column) -> Column:
        return F.when(quantity > 0, 1).otherwise(0)

    pack_equiv = zero_if_no_pack_size(F.try_divide(copies, pack_size))
    packs = F.floor(pack_equiv)
    loose_copies = zero_if_no_pack_size(F.try_mod(copies.cast("long"), pack_size))
    weight = weight_kg(copies, weight_g)
    return {
        "packs": packs,
        "loose_copies": loose_copies,
        "pack_picks": count_picks(packs),
        "loose_picks": count_picks(loose_copies),
        "pack_equiv": pack_equiv,
        "weight_kg": weight,
        "line_sleeve_kg": rules.sleeve_kg_per_kg * weight,
    }
