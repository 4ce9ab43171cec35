"""The two value types every analysis shares: the star schema and a slice."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Column names of the current shop system's export header, in export order,
# and the snake-case names the engine uses for them.
CANONICAL_HEADERS = (
    ("Invoice", "invoice"),
    ("StockCode", "stock_code"),
    ("Description", "description"),
    ("Quantity", "quantity"),
    ("InvoiceDate", "invoice_date"),
    ("Price", "price"),
    ("Customer ID", "customer_id"),
    ("Country", "country"),
)
BUSINESS_COLUMNS = tuple(name for _, name in CANONICAL_HEADERS)

RAW_STAGED_SCHEMA = (
    "invoice string, stock_code string, description string, quantity decimal(28,6), "
    "invoice_date timestamp_ntz, price decimal(18,4), customer_id string, country string, "
    "source_file string"
)
STAGED_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity bigint, "
    "invoice_dt timestamp_ntz, invoice_date date, unit_price decimal(18,4), "
    "customer_id string, country string"
)
FACT_COLUMNS = (
    "date_key", "customer_id", "product_id", "invoice_no", "quantity", "unit_price",
    "line_revenue",
)
FACT_SCHEMA = (
    "date_key date, customer_id string, product_id string, invoice_no string, "
    "quantity bigint, unit_price decimal(18,4), line_revenue decimal(28,4)"
)


@dataclass(frozen=True)
class Star:
    """The modelled tables: typed staging, three dimensions and the line fact.

    ``fact`` may carry an extra ``year_month`` column when it was read from the
    month-partitioned layout; analyses use it for partition pruning and
    :meth:`fact_lines` hides it.
    """

    stg: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_date: DataFrame
    fact: DataFrame
    stg_raw: DataFrame | None = None

    def fact_lines(self) -> DataFrame:
        """The fact with exactly its seven columns."""
        return self.fact.select(*FACT_COLUMNS)

    def has_month_partitions(self) -> bool:
        return "year_month" in self.fact.columns


@dataclass(frozen=True)
class Slice:
    """A dashboard selection: an inclusive day range and a list of countries.

    An empty country list selects every country.
    """

    start: dt.date
    end: dt.date
    countries: tuple[str, ...] = field(default_factory=tuple)

    def __post_init__(self):
        object.__setattr__(self, "start", _as_date(self.start))
        object.__setattr__(self, "end", _as_date(self.end))
        object.__setattr__(self, "countries", tuple(self.countries))


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
