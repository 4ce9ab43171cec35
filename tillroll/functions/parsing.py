"""Lenient, ANSI-safe parsing of the exported text columns.

Every expression here returns NULL for text it cannot read instead of raising,
so a dirty line never fails a job, and no expression depends on the session
time zone: invoice times are wall-clock times and stay zoneless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import strip_unicode

# yyyy-MM-dd, optionally followed by a space or T and H:mm or H:mm:ss[.fraction].
ISO_TS = r"^\d{4}-\d{2}-\d{2}(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?\z"
# M/d/yyyy, optionally followed by a space and H:mm or H:mm:ss.
US_TS = r"^(\d{1,2})/(\d{1,2})/(\d{4})((?: \d{1,2}:\d{2}(?::\d{2})?)?)\z"

# Plain decimal or scientific notation with an optional sign.
NUMBER = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"


def parse_invoice_ts(col: Column) -> Column:
    """Parse an exported invoice time into ``timestamp_ntz``.

    ISO dates come first, then month/day/year. Fractions of a second are cut off,
    impossible calendar values (``2023-02-30``, month 13, hour 24) give NULL and
    a wall-clock time inside a daylight-saving gap is kept as written.

    The text is brought into ISO order and then cast, which Spark compiles;
    splitting it into fields costs several times as much.
    """
    whole_seconds = F.when(F.octet_length(col) <= 19, col).otherwise(F.substring_index(col, ".", 1))
    iso = F.when(col.rlike(ISO_TS), whole_seconds).when(
        col.rlike(US_TS), F.regexp_replace(col, US_TS, "$3-$1-$2$4"))
    return iso.try_cast("timestamp_ntz")


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with ``columns`` added or replaced, each computed once a row.

    Spark pushes a filter on a computed column below it and computes the column
    there again. It doesn't do so for columns that come out of ``inline``.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c not in columns]
    made = df.select(*others, F.inline(F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))))
    return made.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*df.columns, *columns])])


def with_invoice_ts(df: DataFrame, source: str, target: str) -> DataFrame:
    """``df`` with ``target`` = :func:`parse_invoice_ts` of column ``source``."""
    return with_columns_once(df, {target: parse_invoice_ts(F.col(source))})


def parse_decimal(col: Column, precision: int, scale: int) -> Column:
    """Read signed decimal or exponent text, with surrounding white space, as a
    decimal; anything else (currency signs, decimal commas, words) gives NULL."""
    stripped = strip_unicode(col)
    return F.when(col.rlike(NUMBER), col.try_cast(f"decimal({precision},{scale})")).when(
        stripped.rlike(NUMBER), stripped.try_cast(f"decimal({precision},{scale})"))
