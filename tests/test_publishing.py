"""Published versions of the star: switching, stopped builds and the report of changes."""

from collections import Counter

import duckdb
import pytest

from tests.conftest import FEED_TABLES, rows_of
from tillroll.operators import cleaning, star
from tillroll.plans import jobs

TABLES = {
    "stg_invoice_raw": cleaning.RAW_STAGED_LINES_SQL,
    "stg_invoice": cleaning.STG_INVOICE_SQL,
    "dim_customer": star.DIM_CUSTOMER_SQL,
    "dim_product": star.DIM_PRODUCT_SQL,
    "dim_date": star.DIM_DATE_SQL,
    "fact_invoice_line": star.FACT_INVOICE_LINE_SQL,
}


def test_changes_between_versions(spark, small_dir, duck):
    earlier = duckdb.connect()
    earlier.execute("SET TimeZone='UTC'")
    for t in FEED_TABLES:
        kept = f"WHERE received_at < (SELECT max(received_at) - INTERVAL 30 DAY FROM '{small_dir}/{t}.parquet')" if t == "invoice_lines" else ""
        earlier.execute(f"CREATE VIEW {t} AS SELECT * FROM '{small_dir}/{t}.parquet' {kept}")
    want = []
    for name, sql in TABLES.items():
        before, after = (Counter(con.execute(sql).fetchall()) for con in (earlier, duck))
        want.append((name, before.total(), after.total(), (after - before).total(), (before - after).total()))
    assert rows_of(jobs.publish_star_version(spark, small_dir).collect()) == rows_of(want)
    assert dict((r[0], r[3]) for r in want)["fact_invoice_line"] > 0
