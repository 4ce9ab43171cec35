"""Where jobs keep their tables, and how they write them.

Jobs write under the shared folder named by the session's
``spark.checkpoint.dir`` (the cluster's durable scratch space), never under a
machine-local temporary folder. Only a local-mode session without that setting
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a new local temporary folder only
    in local mode when the session names none."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="tillroll-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path for one run of a job; nothing exists there yet."""
    return f"{shared_dir(spark)}/tillroll/{name}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite", replace: str = "static", options: dict[str, str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path`` (replacing an earlier copy when mode is
    ``overwrite``). With ``replace`` set to ``dynamic`` only the partitions that
    ``df`` has rows for are replaced, whatever the session's setting. ``options``
    go to the Parquet writer."""
    # Bounded file size at any scale: at most this many rows per output file.
    writer = df.write.mode(mode).options(
        maxRecordsPerFile=5_000_000, partitionOverwriteMode=replace, **(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def files_digest(spark: SparkSession, paths: list[str]) -> int:
    """A number that changes when a file under ``paths`` is added, removed or
    rewritten. Only names, sizes and modification times are read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    return files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]
