"""Read the input tables of a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicspark import schemas
from civicspark.folders import Folders
from civicspark.session import configure


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Timestamps without a zone are read as UTC."""
    return (
        configure(spark)
        .read.schema(schemas.INPUTS[name])
        .parquet(f"{folder}/{name}.parquet")
    )


def read_documents(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table of fetched documents, repartitioned as needed for parallel decoding."""
    return repartition_documents(read_table(spark, folder, name))


def read_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files."""
    reader = configure(spark).readStream.schema(schemas.INPUTS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{folder}/{name}.parquet"
    if Folders(spark, path).is_file(path):
        # A literal streaming source path must be a directory, but a glob can match a single file.
        return reader.parquet(f"{folder}/{{{name}}}.parquet")
    return reader.parquet(path)


def repartition_documents(df: DataFrame) -> DataFrame:
    """Repartition documents by ID (the first column) if there are fewer partitions than cores.

    Documents are highly compressible, so a few file splits can represent a lot of decoding work.
    Large inputs already have enough splits and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, df.columns[0])
