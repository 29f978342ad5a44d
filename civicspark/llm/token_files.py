"""Read and write a tokenized corpus as ORC files sorted by ``doc_id``.

ORC stores the token ids as run-length encoded integers, in stripes that are read in parallel. Every
stripe has a row index with min/max statistics and a Bloom filter for its document ids, so a filter
on ``doc_id`` skips files, stripes and row groups without decoding any tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    length,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    struct,
    xxhash64,
)

from civicspark.llm.ordering import with_prefix_sum
from civicspark.llm.tokens import Encoding, checksums, texts_to_encode
from civicspark.session import materialize

SCHEMA = "doc_id bigint, n_tokens bigint, ids array<int>"
_MANIFEST_SCHEMA = (
    "doc_id bigint, n_tokens bigint,"
    " split struct<name_length: int, file_name: string, file_block_start: bigint>,"
    " row_no bigint, ids_crc32 bigint"
)


@dataclass(frozen=True)
class FileLayout:
    """ORC layout. Stripes are the unit of read parallelism, and row groups the unit of data skipping."""

    rows_per_file: int = 25_000
    stripe_bytes: int = 16 * 2**20
    rows_per_group: int = 1000
    false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, str]:
        """Return the options for Spark's ORC writer."""
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(self.rows_per_group),
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.rows_per_group),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.false_positives),
        }


def write_token_files(
    docs: DataFrame, path: str, encoding: Encoding, layout: FileLayout = FileLayout()
) -> None:
    """Tokenize every text in full and write the result to ``path``, which must not exist yet.

    Rows are sorted by ``doc_id`` within and across files, with nulls last. An empty text encodes to
    just the end token. Duplicate rows are all written, and salting spreads a heavily duplicated row
    across tasks. Sorting happens before tokenization because texts are smaller than their tokens.
    """
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    (
        texts_to_encode(docs)
        .withColumn("salt", spark_partition_id())
        .repartitionByRange(
            max(parallelism, -(-docs.count() // layout.rows_per_file)),
            *sort_keys,
            "salt",
        )
        .drop("salt")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encoding.encode, "doc_id bigint, ids array<int>")
        .select("doc_id", size("ids").cast("long").alias("n_tokens"), "ids")
        .write.options(**layout.options())
        .orc(path, mode="errorifexists")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``n_tokens`` and ``ids``. Filters on ``doc_id`` are pushed down to ORC indexes."""
    return spark.read.schema(SCHEMA).orc(path)


def token_manifest(stored: DataFrame) -> DataFrame:
    """Return each document's ``start`` offset in the token stream, its token count and its CRC-32.

    ``stored`` is the output of ``read_token_files``. The stream follows file number order, so offsets
    are correct even when different texts share an id. Prefix sums are computed per file split.
    """
    file_name = col("_metadata.file_name")
    # File numbers can exceed their zero-padded width, so sort by name length first.
    split = struct(
        length(file_name).alias("name_length"), file_name, "_metadata.file_block_start"
    )
    rows = stored.withColumns({"split": split, "row_no": monotonically_increasing_id()})
    with_checksums = materialize(rows.mapInArrow(_checksum_batches, _MANIFEST_SCHEMA))
    with_offsets = with_prefix_sum(
        with_checksums, "start", col("n_tokens"), col("split"), ["row_no"]
    )
    return with_offsets.select("doc_id", "start", "n_tokens", "ids_crc32")


def _checksum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", checksums(batch["ids"])
        )
