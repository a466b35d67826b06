"""Business rules and their default values for the forecast and the dispatch report."""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class ForecastRules:
    """Parameters for deriving order quantities from sales.

    Attributes:
        sellout_uplift: Sales multiplier for sold-out deliveries, to account for unmet demand.
        sell_through: Target fraction of an order to be sold.
        unit_weight: Weight of a title's share of copies in its score.
        revenue_weight: Weight of a title's share of revenue in its score.
        one_copy_above: Raw order quantities above this threshold are never rounded down to zero.
        trial_copy_above: The equivalent threshold for a title with no history at the outlet.
    """

    sellout_uplift: Decimal = Decimal("1.2")
    sell_through: float = 0.7
    unit_weight: float = 0.3
    revenue_weight: float = 0.7
    one_copy_above: float = 0.4
    trial_copy_above: float = 0.15


@dataclass(frozen=True)
class Labels:
    """Display labels for segments and shipment tags in dispatch reports."""

    retail: str = "МАП роз"
    leaflet: str = "МАП под лист"
    large_run: str = "МАП под кр тир"
    subscription: str = "МАП под общ"
    line_sorted: str = "линия"
    hand_sorted: str = "ручная"
    no_suffix: str = "Нет"
    collected: str = "self"
    delivered: str = "notself"


@dataclass(frozen=True)
class Form:
    """A paper form. If `cover_rows` is set, a first page of that many rows is always printed."""

    form_id: int
    rows_per_page: int
    cover_rows: int | None = None


@dataclass(frozen=True)
class Forms:
    """The six forms that can accompany a manifest, with their ids and page sizes."""

    annex: Form = Form(5, rows_per_page=14)
    general: Form = Form(1, rows_per_page=14)
    unload_list: Form = Form(4, rows_per_page=32)
    route_list: Form = Form(3, rows_per_page=34)
    trip_sheet: Form = Form(2, rows_per_page=40, cover_rows=32)
    register: Form = Form(7, rows_per_page=40, cover_rows=32)


@dataclass(frozen=True)
class DispatchRules:
    """Parameters for classifying dispatched lines and calculating material usage.

    Attributes:
        leaflet_max_g: Maximum weight in grams (inclusive) for an issue to count as a leaflet.
        large_run_min: Minimum copies received (inclusive) for an issue to count as a large run.
        lookback_days: Days before a period in which receipts still count towards an issue's copies.
        receipt_types: Inbound waybill types that count as receipts.
        catalogue_families: The distributor's own catalogues, which are excluded from all segments.
        air_channel_type: The channel type that unloads at airports; all others use stations.
        pickup_channel_types: The channel types in which the customer collects the shipment.
        sleeve_kg_per_kg: Wrapping film per kilogram of copies.
        sleeve_kg_per_sack: Wrapping film per sack.
    """

    leaflet_max_g: float = 50
    large_run_min: float = 1000
    lookback_days: int = 180
    receipt_types: tuple[int, ...] = (1, 2, 3, 5, 6, 9, 10, 16, 100)
    catalogue_families: tuple[int, ...] = (706, 59563)
    air_channel_type: int = 1
    pickup_channel_types: tuple[int, ...] = (6, 10, 15)
    sleeve_kg_per_kg: float = 0.0025
    sleeve_kg_per_sack: float = 0.0175
    forms: Forms = Forms()
    labels: Labels = Labels()
