"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that the loaders treat as missing, matched exactly (case-sensitive,
# untrimmed). These are the default missing-value markers of the pandas CSV reader,
# which the export tooling relied on.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# The characters with the Unicode White_Space property: tab to carriage return,
# space, next line, no-break space, ogham space mark, en quad to hair space,
# line and paragraph separators, narrow no-break, medium mathematical and
# ideographic space.
_CLASS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_EDGE_SPACE = f"^{_CLASS}+|{_CLASS}+$"


def null_tokens_to_null(col: Column, tokens=NULL_TOKENS) -> Column:
    """NULL when the value equals one of ``tokens`` exactly, else the value.
    Values longer than every token are not looked up among them."""
    longest = max((len(t.encode()) for t in tokens), default=0)
    return F.when((F.octet_length(col) <= longest) & col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


def has_edge_space(col: Column) -> Column:
    """True when the first or last character is Unicode white space. Text that starts
    and ends with a printable ASCII byte has none, which is seen without counting characters."""
    last = F.substring(col.cast("binary"), -1, 1)
    plain = (col >= "!") & (col < "\x7f") & (last >= F.lit(b"!")) & (last < F.lit(b"\x7f"))
    return ~plain & col.rlike(_EDGE_SPACE)


def strip_unicode(col: Column) -> Column:
    """Remove all leading and trailing Unicode white space. The regular
    expression only runs on values that start or end with white space."""
    return F.when(has_edge_space(col), F.regexp_replace(col, _EDGE_SPACE, "")).otherwise(col)


def strip_spaces(col: Column) -> Column:
    """Remove leading and trailing ASCII spaces only (tabs and other space kept)."""
    return F.btrim(col, F.lit(" "))
