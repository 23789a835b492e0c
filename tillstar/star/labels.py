"""The three kinds of revenue and the labels that the warehouse stores for them."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product types. An id that appears in both catalogues identifies two products, one of each type.
SALES = "Sales"
RENTAL = "Rental"


class RevenueKind(NamedTuple):
    """The labels of one kind of revenue, and the catalogue column that holds its price."""

    revenue_source: str
    measure_unit: str
    producttype: str
    pricetype: str
    price_column: str


SALE = RevenueKind("Sales", "NoofUnitSold", SALES, "Unit Sales Price", "productprice")
DAILY_RENTAL = RevenueKind(
    "Daily Rental",
    "Duration In Days",
    RENTAL,
    "Daily Rental Price",
    "productpricedaily",
)
WEEKLY_RENTAL = RevenueKind(
    "Weekly Rental",
    "Duration In Weeks",
    RENTAL,
    "Weekly Rental Price",
    "productpriceweekly",
)
REVENUE_KINDS = (SALE, DAILY_RENTAL, WEEKLY_RENTAL)

# The rental type codes that earn revenue.
RENTAL_TYPES = {"D": DAILY_RENTAL, "W": WEEKLY_RENTAL}


def label(field_name: str) -> Column:
    """Map ``revenue_source`` to the given field of the matching ``RevenueKind``."""
    pairs = ((kind.revenue_source, getattr(kind, field_name)) for kind in REVENUE_KINDS)
    return _map_values("revenue_source", pairs).alias(field_name)


def rental_source() -> Column:
    """Map ``rentaltype`` to ``revenue_source``, or null for types that earn no revenue."""
    pairs = ((code, kind.revenue_source) for code, kind in RENTAL_TYPES.items())
    return _map_values("rentaltype", pairs).alias("revenue_source")


def rental_type() -> Column:
    """Map ``revenue_source`` to ``rentaltype``, or null for sales."""
    pairs = ((kind.revenue_source, code) for code, kind in RENTAL_TYPES.items())
    return _map_values("revenue_source", pairs).alias("rentaltype")


def is_kind(kind: RevenueKind) -> Column:
    """Return whether a row's ``revenue_source`` matches ``kind``."""
    return F.col("revenue_source") == kind.revenue_source


def _map_values(column: str, pairs: Iterable[tuple[str, str]]) -> Column:
    branches = " ".join(f"WHEN '{value}' THEN '{result}'" for value, result in pairs)
    return F.expr(f"CASE {column} {branches} END")
