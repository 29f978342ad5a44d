"""Read corpus tables from a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicspark.session import configure, set_default_configs

# Cap the Arrow batch size: the default 10,000 rows is a lot of text, and both the JVM and Python
# hold several copies of each batch.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "15m"}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, which holds each text with its language and source."""
    return _read(spark, data_dir, "documents")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the binary ``quality`` and ``toxic`` labels, which cover a subset of the documents."""
    return _read(spark, data_dir, "labels")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table."""
    return _read(spark, data_dir, "embeddings")


def _read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    set_default_configs(spark, _SMALL_BATCH_CONF)
    return configure(spark).read.parquet(f"{data_dir}/{table_name}.parquet")
