"""Cleaning and typing of raw invoice lines.

The loader stage (:func:`load_raw_lines`) keeps the raw text columns but treats
null tokens as missing, drops lines without the required fields or with an
unreadable invoice time, strips product text and turns quantity and price into
decimals. :func:`stage_invoices` then types the survivors into ``stg_invoice``.
All of it is row-local: one narrow stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_decimal, with_columns_once, with_invoice_ts
from tillroll.functions.text import NULL_TOKENS, null_tokens_to_null, strip_spaces, strip_unicode
from tillroll.model import BUSINESS_COLUMNS

REQUIRED = ("invoice", "stock_code", "invoice_date", "price", "quantity")

# Stands for the buyer of lines without one.
UNKNOWN_BUYER = "UNKNOWN"


def apply_null_tokens(lines: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Replace exact null tokens by NULL in every business text column."""
    return with_columns_once(lines, {c: null_tokens_to_null(F.col(c), tokens) for c in BUSINESS_COLUMNS})


def drop_incomplete(lines: DataFrame) -> DataFrame:
    """Drop lines missing invoice, stock code, invoice time, price or quantity."""
    return lines.dropna(subset=list(REQUIRED))


def parse_dates(lines: DataFrame) -> DataFrame:
    """Parse ``invoice_date`` to ``timestamp_ntz`` and drop lines that fail."""
    return with_invoice_ts(lines, "invoice_date", "invoice_date").where(F.col("invoice_date").isNotNull())


def strip_text(lines: DataFrame) -> DataFrame:
    """Strip edge Unicode white space from stock code and description."""
    return lines.withColumns(
        {"stock_code": strip_unicode(F.col("stock_code")),
         "description": strip_unicode(F.col("description"))}
    )


def coerce_numeric(lines: DataFrame) -> DataFrame:
    """Quantity to decimal(28,6) and price to decimal(18,4); bad text becomes NULL
    and the line is kept."""
    return lines.withColumns(
        {"quantity": parse_decimal(F.col("quantity"), 28, 6),
         "price": parse_decimal(F.col("price"), 18, 4)}
    )


def load_raw_lines(lines: DataFrame, tokens=NULL_TOKENS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw staged lines (``stg_invoice_raw``) from lines under the engine's
    column names; ``keep`` names extra input columns to carry along."""
    out = coerce_numeric(strip_text(parse_dates(drop_incomplete(apply_null_tokens(lines, tokens)))))
    return out.select(*BUSINESS_COLUMNS, "source_file", *keep)


def buyer_number(col: Column) -> Column:
    """A raw buyer number as staging writes it: ``20731.0`` loses its ``.0``."""
    return F.when(col.endswith(".0"), F.regexp_replace(col, r"^(\d+)\.0\z", "$1")).otherwise(col)


def stage_invoices(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed staging (``stg_invoice``) from raw staged lines.

    Quantity is truncated toward zero, a float-rendered buyer number such as
    ``20731.0`` loses its ``.0``, a missing buyer becomes ``UNKNOWN`` (an
    ordinary customer from here on) and the country loses edge ASCII spaces.
    Invoice and buyer text is otherwise kept as exported. ``keep`` names extra
    input columns to carry along.
    """
    kept = raw.where(F.col("quantity").isNotNull() & F.col("price").isNotNull())
    return kept.select(
        F.col("invoice").alias("invoice_no"),
        "stock_code",
        "description",
        F.col("quantity").try_cast("bigint").alias("quantity"),
        F.col("invoice_date").alias("invoice_dt"),
        F.to_date("invoice_date").alias("invoice_date"),
        F.col("price").alias("unit_price"),
        F.coalesce(buyer_number(F.col("customer_id")), F.lit(UNKNOWN_BUYER)).alias("customer_id"),
        strip_spaces(F.col("country")).alias("country"),
        *keep,
    )


def rejection_reasons(lines: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Tag every line with the first reason it would be rejected, or NULL.

    Reasons, in order: ``missing_field``, ``bad_date``, ``bad_quantity``,
    ``bad_price``. The original text columns are left untouched.
    """
    cleaned = {c: null_tokens_to_null(F.col(c), tokens) for c in REQUIRED}
    missing = F.lit(False)
    for c in REQUIRED:
        missing = missing | cleaned[c].isNull()
    reason = (
        F.when(missing, "missing_field")
        .when(F.col("_parsed_date").isNull(), "bad_date")
        .when(parse_decimal(F.col("quantity"), 28, 6).isNull(), "bad_quantity")
        .when(parse_decimal(F.col("price"), 18, 4).isNull(), "bad_price")
    )
    return with_invoice_ts(lines, "invoice_date", "_parsed_date").withColumn("reason", reason).drop("_parsed_date")


# ---------------------------------------------------------------------------
# Check SQL (DuckDB dialect) over the feed tables registered under their
# names, used by the tests to check the loader and staging independently.

def _sql_null_tokens(col: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    return f"CASE WHEN {col} IN ({tokens}) THEN NULL ELSE {col} END"


_SQL_SPACE = r"[\s\x0B\x{85}\pZ]"
_SQL_DATE_PARTS = r"""
  SELECT *,
    regexp_matches(invoice_date, '^\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$') AS iso,
    regexp_matches(invoice_date, '^\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d{2}(:\d{2})?)?$') AS us
  FROM tokens
"""

FEED_LINES_SQL = """
SELECT 'invoice_lines' AS feed, invoice, stock_code, description, quantity, invoice_date, price,
       customer_id, country, source_file, line_no
FROM invoice_lines
UNION ALL
SELECT 'invoice_lines_legacy', "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
       "UnitPrice", "CustomerID", "Country", source_file, line_no
FROM invoice_lines_legacy
"""

PARSED_FEED_LINES_SQL = rf"""
WITH feed AS ({FEED_LINES_SQL}),
tokens AS (
  SELECT feed, source_file, line_no,
         invoice AS raw_invoice, quantity AS raw_quantity, invoice_date AS raw_invoice_date, price AS raw_price,
         {_sql_null_tokens('invoice')} AS invoice, {_sql_null_tokens('stock_code')} AS stock_code,
         {_sql_null_tokens('description')} AS description, {_sql_null_tokens('quantity')} AS quantity,
         {_sql_null_tokens('invoice_date')} AS invoice_date, {_sql_null_tokens('price')} AS price,
         {_sql_null_tokens('customer_id')} AS customer_id, {_sql_null_tokens('country')} AS country
  FROM feed
),
shaped AS ({_SQL_DATE_PARTS}),
parts AS (
  SELECT *,
    CASE WHEN iso THEN CAST(regexp_extract(invoice_date, '^(\d{{4}})', 1) AS INT)
         WHEN us THEN CAST(regexp_extract(invoice_date, '^\d+/\d+/(\d{{4}})', 1) AS INT) END AS y,
    CASE WHEN iso THEN CAST(regexp_extract(invoice_date, '^\d{{4}}-(\d{{2}})', 1) AS INT)
         WHEN us THEN CAST(regexp_extract(invoice_date, '^(\d+)/', 1) AS INT) END AS mo,
    CASE WHEN iso THEN CAST(regexp_extract(invoice_date, '^\d{{4}}-\d{{2}}-(\d{{2}})', 1) AS INT)
         WHEN us THEN CAST(regexp_extract(invoice_date, '^\d+/(\d+)/', 1) AS INT) END AS dd,
    COALESCE(TRY_CAST(NULLIF(regexp_extract(invoice_date, '[ T](\d{{1,2}}):', 1), '') AS INT), 0) AS hh,
    COALESCE(TRY_CAST(NULLIF(regexp_extract(invoice_date, ':(\d{{2}})', 1), '') AS INT), 0) AS mi,
    COALESCE(TRY_CAST(NULLIF(regexp_extract(invoice_date, ':\d{{2}}:(\d{{2}})', 1), '') AS INT), 0) AS ss
  FROM shaped
),
dated AS (
  SELECT *,
    CASE WHEN (iso OR us) AND hh < 24 AND mi < 60 AND ss < 60
              AND TRY_CAST(printf('%04d-%02d-%02d', y, mo, dd) AS DATE) IS NOT NULL
         THEN CAST(TRY_CAST(printf('%04d-%02d-%02d', y, mo, dd) AS DATE) AS TIMESTAMP)
              + to_seconds(hh * 3600 + mi * 60 + ss) END AS ts,
    regexp_replace(quantity, '^{_SQL_SPACE}+|{_SQL_SPACE}+$', '', 'g') AS q_text,
    regexp_replace(price, '^{_SQL_SPACE}+|{_SQL_SPACE}+$', '', 'g') AS p_text
  FROM parts
)
SELECT feed, source_file, line_no, raw_invoice, raw_quantity, raw_invoice_date, raw_price,
  invoice, stock_code, description, customer_id, country, ts,
  CASE WHEN regexp_matches(q_text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
       THEN TRY_CAST(q_text AS DECIMAL(28,6)) END AS q_num,
  CASE WHEN regexp_matches(p_text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
       THEN TRY_CAST(p_text AS DECIMAL(18,4)) END AS p_num,
  (invoice IS NULL OR stock_code IS NULL OR invoice_date IS NULL OR price IS NULL OR quantity IS NULL) AS missing
FROM dated
"""

RAW_STAGED_LINES_SQL = rf"""
SELECT invoice,
  regexp_replace(stock_code, '^{_SQL_SPACE}+|{_SQL_SPACE}+$', '', 'g') AS stock_code,
  regexp_replace(description, '^{_SQL_SPACE}+|{_SQL_SPACE}+$', '', 'g') AS description,
  q_num AS quantity, ts AS invoice_date, p_num AS price, customer_id, country, source_file
FROM ({PARSED_FEED_LINES_SQL}) p
WHERE NOT missing AND ts IS NOT NULL
"""

STG_INVOICE_SQL = rf"""
SELECT invoice AS invoice_no, stock_code, description,
  CAST(trunc(quantity) AS BIGINT) AS quantity,
  invoice_date AS invoice_dt, CAST(invoice_date AS DATE) AS invoice_date,
  price AS unit_price,
  COALESCE(regexp_replace(customer_id, '^(\d+)\.0$', '\1'), 'UNKNOWN') AS customer_id,
  trim(country, ' ') AS country
FROM ({RAW_STAGED_LINES_SQL}) r
WHERE quantity IS NOT NULL AND price IS NOT NULL
"""

REJECTED_LINES_SQL = rf"""
SELECT feed, source_file, line_no,
  CASE WHEN missing THEN 'missing_field' WHEN ts IS NULL THEN 'bad_date'
       WHEN q_num IS NULL THEN 'bad_quantity' ELSE 'bad_price' END AS reason,
  raw_invoice AS invoice, raw_quantity AS quantity, raw_invoice_date AS invoice_date, raw_price AS price
FROM ({PARSED_FEED_LINES_SQL}) p
WHERE missing OR ts IS NULL OR q_num IS NULL OR p_num IS NULL
"""
