"""Read the named Parquet tables of a folder with their declared schemas.

Types are never inferred: IDs made of digits stay strings and timestamps come back as
``timestamp_ntz`` whatever the session time zone. Only the columns a job selects are
read, and filters on them reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.schemas import (
    BATCH_SCHEMA,
    LOG_SCHEMA,
    PAYLOAD_SCHEMA,
    RECORD_SCHEMA,
    STAGED_SCHEMA,
    TRANSACTION_SCHEMA,
)

DECLARED: dict[str, T.StructType] = {
    "batches": BATCH_SCHEMA,
    "batch_records": RECORD_SCHEMA,
    "staged_rows": STAGED_SCHEMA,
    "payloads": PAYLOAD_SCHEMA,
    "ledger": TRANSACTION_SCHEMA,
    "audit_log": LOG_SCHEMA,
}


# Inbound and stored tables whose rows get per-row work (trimming, key folding).
WIDE_WORK = {"batch_records", "staged_rows", "payloads", "ledger"}


def spread(df: DataFrame) -> DataFrame:
    """Round-robin an input read as fewer partitions than the cluster has cores (one
    small file, say) so per-row work runs on every core. Inputs already split into
    enough partitions are returned unchanged, so at scale this adds no shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``, with its declared schema when it has one."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    df = reader.parquet(table_path(folder, name))
    return spread(df) if name in WIDE_WORK else df


class Tables:
    """The tables of one folder, read lazily by attribute: ``Tables(spark, d).ledger``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``folder`` as a stream of new files, with its declared
    schema. A table stored as a single file is watched through its folder with a file
    name filter, so files added later under that name are picked up too."""
    path = table_path(folder, name)
    reader = spark.readStream.schema(DECLARED[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
