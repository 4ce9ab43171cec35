"""CSV files cut into tiny splits, against Python's csv module over whole files."""

import csv
import io
import random

import pytest

from tillroll.plans import storage, warehouse
from tillroll.sources.csv_splits import read_csv_splits

HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]


@pytest.fixture
def tiny_splits(spark):
    sizes = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    for name in sizes:
        spark.conf.set(name, "300b")
    yield
    for name in sizes:
        spark.conf.unset(name)


def made_up_lines(n, seed):
    """Invented lines; descriptions hold quotes, commas and line breaks, some longer than several splits."""
    rng = random.Random(seed)
    parts = ['"', ",", "\n", "\r\n", "mug", " ", "é", '""', "\n\n"]
    return [[str(i), f"P{i % 7}", "".join(rng.choices(parts, k=rng.choice([1, 5, 30, 900]))), "2", "2022-05-01 10:00:00", "1.50", "7", "UK"]
            for i in range(n)]


def write(folder, name, rows, header=HEADER, mark="", **options):
    text = io.StringIO(newline="")
    csv.writer(text, **options).writerows([header, *rows])
    (folder / name).write_text(mark + text.getvalue(), encoding="utf-8", newline="")


def test_records_that_cross_splits_come_back_whole(spark, tmp_path, tiny_splits):
    one, two, three = made_up_lines(300, 1), made_up_lines(40, 2), made_up_lines(1, 3)
    write(tmp_path, "one.csv", one, lineterminator="\n")
    write(tmp_path, "two.csv", [r[::-1] for r in two], HEADER[::-1], "\ufeff", quoting=csv.QUOTE_ALL)
    write(tmp_path, "three.csv", three, ["InvoiceNo", *HEADER[1:]])
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "header.csv").write_text("Invoice,Price\n")
    lines = read_csv_splits(spark, str(tmp_path), {"InvoiceNo": "Invoice"})
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
    found = sorted(tuple(r)[:8] + (r.source_file.rsplit("/", 1)[1],) for r in lines.collect())
    assert found == sorted((*r, name) for name, rows in (("one.csv", one), ("two.csv", two), ("three.csv", three)) for r in rows)


def test_damaged_quotes_and_returns_do_not_stop_a_load(spark, tmp_path):
    # Made-up damage: a carriage return outside quotes, a short record, and a quote that is never closed.
    (tmp_path / "a.csv").write_bytes(b'Invoice,Description,Price\n1,a\rb,2\n2\n\n3,"open,4\n5,x,6\n')
    found = {(r.invoice, r.description, r.price) for r in read_csv_splits(spark, str(tmp_path), {}).collect()}
    assert found == {("1", "a\rb", "2"), ("2", None, None), ("3", "open,4\n5,x,6\n", None)}


def test_star_from_csv_is_the_same_for_any_split_size(spark, tmp_path, tiny_splits):
    write(tmp_path, "one.csv", made_up_lines(60, 4) * 2)
    root = storage.new_run_dir(spark, "test-csv")
    small = sorted(map(tuple, warehouse.build_star_from_csv(spark, str(tmp_path), root).fact_lines().collect()))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    again = warehouse.build_star_from_csv(spark, str(tmp_path), root)
    assert small == sorted(map(tuple, again.fact_lines().collect())) and len(small) == 120
    assert again.dim_product.count() == 7 and again.stg_raw.count() == 120
