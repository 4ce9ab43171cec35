import pytest


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root.rstrip('/')}/sf0.01"


@pytest.fixture(scope="session")
def texts(spark, data_dir):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()}
