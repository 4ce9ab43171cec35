"""Reading the two invoice-line feeds under one set of column names.

The current shop system's snapshot (``invoice_lines``) already uses the engine's
snake-case names. The legacy system's snapshot uses its own header names, which
are mapped through the ``header_aliases`` table (alias -> canonical header) and
then to the snake-case names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.model import BUSINESS_COLUMNS, CANONICAL_HEADERS

CURRENT_FEED = "invoice_lines"
LEGACY_FEED = "invoice_lines_legacy"

FEED_COLUMNS = (*BUSINESS_COLUMNS, "source_file", "line_no", "received_at")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def alias_map(aliases: DataFrame) -> dict[str, str]:
    """The spellings of this engine's own headers as a dict; rows for other headers stay behind."""
    known = aliases.where(F.col("canonical").isin([head for head, _ in CANONICAL_HEADERS]))
    rows = known.select("alias", "canonical").distinct().collect()
    return {r["alias"]: r["canonical"] for r in rows}


def column_for_header(header: str, aliases: dict[str, str]) -> str | None:
    """Engine column name for an export header, or None for an unknown header."""
    canonical = aliases.get(header, header)
    for head, name in CANONICAL_HEADERS:
        if canonical == head:
            return name
    if header in BUSINESS_COLUMNS or header in ("source_file", "line_no", "received_at"):
        return header
    return None


def map_columns(lines: DataFrame, aliases: dict[str, str]) -> DataFrame:
    """Rename export headers to engine names, drop unknown columns and add the
    missing optional ones as NULL. Raises if a required business column is absent."""
    picked = {}
    for c in lines.columns:
        name = column_for_header(c, aliases)
        if name is not None and name not in picked:
            picked[name] = F.col(f"`{c}`")
    missing = [c for c in BUSINESS_COLUMNS if c not in picked and c != "description"]
    if missing:
        raise ValueError(f"input lacks required columns: {missing}")
    cols = []
    for name in FEED_COLUMNS:
        if name in picked:
            col = picked[name]
            if name in BUSINESS_COLUMNS or name == "source_file":
                col = col.cast("string")
            cols.append(col.alias(name))
        elif name == "received_at":
            cols.append(F.lit(None).cast("timestamp").alias(name))
        elif name == "line_no":
            cols.append(F.lit(None).cast("bigint").alias(name))
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    return lines.select(*cols)


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds as one DataFrame of raw text lines with a ``feed`` column."""
    aliases = alias_map(read_table(spark, data_dir, "header_aliases"))
    current = map_columns(read_table(spark, data_dir, CURRENT_FEED), aliases)
    legacy = map_columns(read_table(spark, data_dir, LEGACY_FEED), aliases)
    return current.withColumn("feed", F.lit(CURRENT_FEED)).unionByName(legacy.withColumn("feed", F.lit(LEGACY_FEED)))


def read_current_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the current system's feed, with its arrival time."""
    aliases = alias_map(read_table(spark, data_dir, "header_aliases"))
    return map_columns(read_table(spark, data_dir, CURRENT_FEED), aliases)
