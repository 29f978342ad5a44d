"""Pack documents into fixed-length training sequences with minimal padding.

A document is split only when it exceeds the sequence length, into full-length pieces and a
remainder. From a histogram of piece lengths, ``cutting_stock`` finds the packing patterns that
need the fewest sequences, and the n-th piece of each length is assigned to the n-th slot of that
length. Only the histogram and the patterns pass through the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    expr,
    flatten,
    lit,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from civicspark.llm.cutting_stock import plan_patterns
from civicspark.llm.ordering import block_count, with_prefix_sum
from civicspark.llm.tokens import Encoding, checksums, texts_to_encode
from civicspark.operators.relational import create_literal_frame
from civicspark.schemas import LONG, columns
from civicspark.session import materialize

SEQUENCE_LENGTH = 2048

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
)
_PLACEMENT_SCHEMA = columns(
    size=LONG, first_rank=LONG, end_rank=LONG, first_sequence=LONG, each=LONG
)


def pack_documents(
    docs: DataFrame,
    encoding: Encoding,
    length: int = SEQUENCE_LENGTH,
    step: int = 8,
    with_ids: bool = False,
) -> DataFrame:
    """Return one row per document piece, with its ``sequence_id`` and ``offset`` in that sequence.

    Each piece has ``doc_id``, ``start``, ``length``, ``ids_crc32`` and ``doc_tokens``. Set
    ``with_ids`` to include the token ``ids``, which ``build_sequences`` requires. An empty text
    encodes to just the end token. Every row is packed, including those with null or duplicate ids.

    Lengths are rounded up to multiples of ``step`` for planning, which keeps the linear program
    small and costs half a step of padding per piece on average.
    """
    if step < 1 or length < 1 or length % step:
        raise ValueError("length must be a positive multiple of step")
    schema = f"{_PIECE_SCHEMA}, ids array<int>" if with_ids else _PIECE_SCHEMA
    split_batches = partial(_split_into_pieces, encoding, length, with_ids)
    return place_pieces(
        materialize(texts_to_encode(docs).mapInArrow(split_batches, schema)),
        length,
        step,
    )


def place_pieces(pieces: DataFrame, length: int, step: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to materialized pieces. Both are zero-based and gapless."""
    spark = pieces.sparkSession
    sized = pieces.withColumn("size", ceil(col("length") / step))
    demand = np.zeros(length // step, np.int64)
    for size, count in sized.groupBy("size").count().collect():
        demand[size - 1] = count
    placements = create_literal_frame(
        spark, _iter_placements(plan_patterns(demand)), _PLACEMENT_SCHEMA
    )

    # Pieces are ranked by hash and blocks are hash ranges, so ranks don't depend on the block count.
    piece_hash = F.hash("doc_id", "start", "ids_crc32").cast("long") + 2**31
    block_counts = (
        np.ceil(block_count(spark) * (demand / max(demand.sum(), 1)))
        .astype(int)
        .tolist()
    )
    block = shiftright(
        piece_hash * element_at(lit(block_counts), col("size").cast("int")), 32
    )
    tiebreakers = ["doc_id", "start", "ids_crc32", "doc_tokens"]
    ranked = with_prefix_sum(
        sized, "rank", lit(1), block, [piece_hash, *tiebreakers], keys=["size"]
    )

    rank = col("rank")
    first_rank = col("first_rank")
    sequence_id = col("first_sequence") + expr("(rank - first_rank) div each")
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    return (
        ranked.join(broadcast(placements), "size")
        .filter((rank >= first_rank) & (rank < col("end_rank")))
        .withColumn("sequence_id", sequence_id)
        .withColumn("offset", F.sum("length").over(sequence_window) - col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def build_sequences(
    placed_pieces: DataFrame, pad_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence, with ``ids``, ``n_tokens`` (before padding) and ``pieces``.

    Sequences are padded to ``length``, except those whose token count is a power of two, which can
    be batched as is.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = placed_pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(length - col("n_tokens"))
    padding = array_repeat(lit(pad_id), pad_length.cast("int"))
    return sequences.select(
        "sequence_id",
        concat(flatten("pieces.ids"), padding).alias("ids"),
        "n_tokens",
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _iter_placements(plan: Mapping[tuple[int, ...], int]) -> Iterator[dict[str, int]]:
    """Yield the rank range and target sequences for each piece size in each pattern."""
    first_sequence, next_rank = 0, Counter()
    for pattern, num_sequences in sorted(plan.items(), reverse=True):
        for size, per_sequence in Counter(pattern).items():
            ranks = {
                "first_rank": next_rank[size],
                "end_rank": next_rank[size] + per_sequence * num_sequences,
            }
            yield ranks | {
                "size": size,
                "first_sequence": first_sequence,
                "each": per_sequence,
            }
            next_rank[size] = ranks["end_rank"]
        first_sequence += num_sequences


def _split_into_pieces(
    encoding: Encoding, length: int, with_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in encoding.encode(batches):
        offsets = batch["ids"].offsets.to_numpy().astype(np.int64)
        token_counts = np.diff(offsets)
        piece_counts = -(-token_counts // length)
        doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
        starts = (
            np.arange(len(doc_indices))
            - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
        ) * length
        piece_offsets = np.append(offsets[doc_indices] + starts, offsets[-1])
        ids = pa.ListArray.from_arrays(
            piece_offsets.astype(np.int32), batch["ids"].values
        )
        columns = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": np.diff(piece_offsets),
            "ids_crc32": checksums(ids),
            "doc_tokens": token_counts[doc_indices],
        }
        yield pa.record_batch(columns | {"ids": ids} if with_ids else columns)
