"""Shipment handling attributes derived from the waybill number, channel and destination."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from kioskflow.functions.dates import timestamp_ntz_lit
from kioskflow.rules import DispatchRules, Labels

# Waybill number markers, in upper and lower case. The first is the Cyrillic letter Ve (U+0412,
# U+0432), which looks like a Latin B; the second uses a Latin L.
EXCLUSION_MARKERS = ("В", "в")
SORTING_LINE_MARKERS = ("/L", "/l")
SUFFIX_LENGTH = 10

# An unnamed unload point is labelled with its mail wagon, e.g. "ПВ 007".
WAGON_PREFIX = "ПВ "
WAGON_DIGITS = 3


def _contains_marker(text: Column, markers: tuple[str, str]) -> Column:
    upper, lower = markers
    return text.contains(upper) | text.contains(lower)


def is_reportable(text: Column) -> Column:
    """Check that a waybill number or suffix is non-null and contains no exclusion marker."""
    return text.isNotNull() & ~_contains_marker(text, EXCLUSION_MARKERS)


def sort_mode(waybill_number: Column, labels: Labels) -> Column:
    """Label a shipment as sorted on the sorting line or by hand."""
    is_line_sorted = _contains_marker(waybill_number, SORTING_LINE_MARKERS)
    return F.when(is_line_sorted, labels.line_sorted).otherwise(labels.hand_sorted)


def waybill_suffix(waybill_number: Column, labels: Labels) -> Column:
    """Extract the waybill type: up to ten characters of its number, starting at the first slash."""
    slash_pos = F.instr(waybill_number, "/")
    return F.when(slash_pos == 0, labels.no_suffix).otherwise(
        F.substring(waybill_number, slash_pos, SUFFIX_LENGTH)
    )


def delivery_mode(channel_type: Column, rules: DispatchRules) -> Column:
    """Label a shipment as collected by the customer or delivered."""
    is_pickup = channel_type.isin(*rules.pickup_channel_types)
    return F.when(is_pickup, rules.labels.collected).otherwise(rules.labels.delivered)


def format_wagon_name(wagon: Column) -> Column:
    return F.concat(F.lit(WAGON_PREFIX), F.lpad(F.rtrim(wagon), WAGON_DIGITS, "0"))


def effective_sort_type(sort_rules: Column, sent_at: Column, run_date: date) -> Column:
    """Return the sort type of the rule that expires soonest after `sent_at`.

    Ties go to the lowest type, nulls last. Rules have no start date, and a rule without an end date
    is valid until the run date.
    """

    def to_sort_key(rule: Column) -> Column:
        expiry = F.coalesce(rule["valid_until"], timestamp_ntz_lit(run_date))
        sort_key = F.struct(
            expiry.alias("expiry"),
            rule["sort_type"].isNull().alias("untyped"),
            rule["sort_type"].alias("sort_type"),
        )
        return F.when(rule.isNotNull() & (expiry > sent_at), sort_key)

    return F.array_min(F.transform(sort_rules, to_sort_key))["sort_type"]
