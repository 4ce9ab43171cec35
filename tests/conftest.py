import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

FEED_TABLES = ("invoice_lines", "invoice_lines_legacy", "export_files", "header_aliases")


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root.rstrip('/')}/sf0.001"


@pytest.fixture(scope="session")
def duck(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con


def normalise(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if type(value).__name__ == "Decimal":
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(records):
    out = [tuple(normalise(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((0, "") if v is None else (1, str(v)) for v in r))
