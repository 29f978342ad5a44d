"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of a vector are quantised separately, and the pair of centroids defines its cell. A
query probes cells in order of summed centroid distance until it has enough candidates, which are
then reranked by exact Euclidean distance.

Entries are partitioned into blocks of roughly equal size, and a large cell spans several blocks. A
task holds one block in memory at a time and streams the queries that probe it. Only the codebooks
and cell counts are sent to all tasks, and ``MAX_CENTROIDS`` bounds the size of both.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    exists,
    forall,
    size,
    xxhash64,
)

from civicspark.llm.texts import iter_values, iter_arrays, to_list_array
from civicspark.operators.relational import (
    deduplicate_by_key,
    rank_within_groups,
    require_between,
    union_by_name,
)
from civicspark.session import materialize

MAX_CENTROIDS = 1024

_KMEANS_PASSES = 10
_ROWS_PER_SLICE = 4096
_PROBE_SCHEMA = "block bigint, id bigint, vector array<double>, cells array<int>"
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double, cell int"


@dataclass(frozen=True)
class Cells:
    """The codebooks for both vector halves and the entry count for each pair of centroids."""

    codebooks: tuple[np.ndarray, np.ndarray]
    counts: np.ndarray
    block_rows: int

    def nearest_first(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all cells by ascending summed distance. The heap holds only the search frontier."""
        halves = np.array_split(vector, 2)
        distances = [
            ((codebook - half) ** 2).sum(1)
            for codebook, half in zip(self.codebooks, halves)
        ]
        rows, columns = (
            np.argsort(dists, kind="stable").tolist() for dists in distances
        )
        row_dists, col_dists = (np.sort(dists).tolist() for dists in distances)
        frontier = [(row_dists[0] + col_dists[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield rows[i] * len(columns) + columns[j]
            if j + 1 < len(columns):
                heapq.heappush(frontier, (row_dists[i] + col_dists[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(frontier, (row_dists[i + 1] + col_dists[0], i + 1, 0))

    def starts(self) -> np.ndarray:
        """Return each cell's start offset: the number of entries in all preceding cells."""
        return np.cumsum(self.counts) - self.counts


@dataclass(frozen=True)
class MultiIndex:
    """Cell metadata and the indexed entries (``block``, ``id``, ``vector`` and ``cell``)."""

    cells: Cells
    entries: DataFrame

    def search(self, queries: DataFrame, k: int, candidates: int) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

        Queries need ``vec_id`` and ``embedding`` columns and are filtered by the same rules as
        entries. Each query reranks at least ``candidates`` entries and never matches the entry
        with its own id. Ties go to the smaller id.
        """
        require_between("k", k, 1, 1000)
        dim = sum(codebook.shape[1] for codebook in self.cells.codebooks)
        vectors = _valid_vectors(queries).filter(size("vector") == dim)
        return self._nearest(vectors, k, candidates).select(
            "query_id", "rank", "vec_id", "score"
        )

    def candidates_for(self, recall: float, k: int, trials: int = 200) -> int:
        """Estimate how many candidates a search needs to reach the given recall at ``k``.

        Ground truth comes from a brute-force search for at most ``trials`` sampled entries.
        Clustered vectors need few candidates; uniformly distributed ones need much of the index.
        """
        require_between("trials", trials, 1, 1000)
        queries = materialize(
            _sample_by_hash(self.entries, trials).select("id", "vector")
        )
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        ground_truth = self._nearest(
            queries.repartition(parallelism, "id"), k, int(self.cells.counts.sum())
        )
        neighbour_cells = (
            ground_truth.groupBy("query_id")
            .agg(collect_list("cell"))
            .toDF("id", "cells")
        )
        depths_df = neighbour_cells.join(broadcast(queries), "id").mapInArrow(
            partial(_probe_depths, self.cells), "depth bigint"
        )
        depths = depths_df.toArrow()["depth"].to_numpy()
        return (
            int(np.quantile(depths, recall, method="higher")) + 1 if len(depths) else k
        )

    def _nearest(self, vectors: DataFrame, k: int, candidates: int) -> DataFrame:
        probes = vectors.mapInArrow(
            partial(_probe, self.cells, max(candidates, k + 1)), _PROBE_SCHEMA
        )
        matches = (
            union_by_name([self.entries, probes])
            .repartition("block")
            .sortWithinPartitions("block", col("cell").isNull())
            .mapInArrow(partial(_rerank, k), _RESULT_SCHEMA)
        )
        top_k = rank_within_groups(matches, ["query_id"], ["score", "vec_id"], k)
        return top_k.withColumn("rank", col("rank").cast("int"))


def build_index(
    embeddings: DataFrame,
    sample_size: int = 20_000,
    rows_per_cell: int = 4,
    block_rows: int = 2**15,
) -> MultiIndex:
    """Index every valid ``embedding``, fitting the codebooks on at most ``sample_size`` of them.

    A row is dropped if its ``vec_id`` is null, or if its vector is null, all zeros, not of the most
    common dimension, or has a null or non-finite component. Rows are deduplicated by id, keeping
    the greatest vector. The number of centroids targets an average of ``rows_per_cell`` entries per
    cell. Blocks have about ``block_rows`` entries, or fewer if cores would otherwise be idle; the
    block size does not affect results.
    """
    valid_df = materialize(_valid_vectors(embeddings))
    dim_counts = valid_df.groupBy(size("vector").alias("width")).count()
    dim, num_rows = dim_counts.orderBy(desc("count"), "width").first() or (0, 0)
    vectors = valid_df.filter(size("vector") == dim)

    sampled_vectors = (
        _sample_by_hash(vectors, sample_size).toArrow()["vector"].combine_chunks()
    )
    sample = _to_matrix(sampled_vectors) if num_rows else np.zeros((1, 0))
    num_centroids = min(
        MAX_CENTROIDS, len(sample), math.isqrt(num_rows // rows_per_cell) + 1
    )
    codebooks = tuple(
        _kmeans(half, num_centroids) for half in np.array_split(sample, 2, axis=1)
    )

    assigned = materialize(
        vectors.withColumn("cell", _assign_cell(col("vector"), codebooks))
    )
    cell_counts = assigned.groupBy("cell").count().toArrow()
    counts = np.zeros(num_centroids**2, np.int64)
    counts[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    rows_per_task = (
        num_rows // (2 * embeddings.sparkSession.sparkContext.defaultParallelism) + 1
    )
    cells = Cells(codebooks, counts, min(block_rows, rows_per_task))
    return MultiIndex(cells, assigned.withColumn("block", _assign_block(cells)))


def nearest_candidate_mask(
    vectors: np.ndarray, squared_norms: np.ndarray, query: np.ndarray, count: int
) -> np.ndarray:
    """Return a mask selecting a superset of the query's ``count`` nearest vectors, including ties.

    Estimating distances from dot products and ``squared_norms`` is much faster than subtracting
    vectors. A vector is pruned only if it is too far even under worst-case rounding error.
    """
    if len(vectors) <= count:
        return np.ones(len(vectors), bool)
    float_info = np.finfo(np.float64)
    with np.errstate(over="ignore", invalid="ignore"):
        norm_sums = squared_norms + query @ query
        estimates = norm_sums - 2 * np.einsum("ij,j->i", vectors, query)
        errors = 8 * (len(query) + 2) * (float_info.eps * norm_sums + float_info.tiny)
        estimates[np.isinf(estimates)] = np.nan
        return ~(
            estimates - errors > np.partition(estimates + errors, count - 1)[count - 1]
        )


def _valid_vectors(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    valid_df = embeddings.filter(col("vec_id").isNotNull() & is_valid)
    vectors = valid_df.select(
        col("vec_id").cast("long").alias("id"), vector.alias("vector")
    )
    return deduplicate_by_key(vectors, ["id"], ["vector"])


def _sample_by_hash(vectors: DataFrame, max_rows: int) -> DataFrame:
    return vectors.orderBy(xxhash64("id"), "id").limit(max_rows)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = points[:num_clusters].copy()
    for _ in range(_KMEANS_PASSES):
        labels = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        cluster_sizes = np.bincount(labels, minlength=num_clusters)[:, None]
        np.divide(sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_norms = (centroids**2).sum(1) / 2
    chunks = np.array_split(points, len(points) // _ROWS_PER_SLICE + 1)
    return np.concatenate(
        [(half_norms - chunk @ centroids.T).argmin(1) for chunk in chunks]
    )


def _assign_cell(vector: Column, codebooks: tuple[np.ndarray, np.ndarray]) -> Column:
    @arrow_udf("int")
    def compute_cell_ids(vectors: pa.Array) -> pa.Array:
        halves = np.array_split(_to_matrix(vectors), 2, axis=1)
        row, column = map(_nearest_centroids, halves, codebooks)
        return pa.array(row * len(codebooks[1]) + column, pa.int32())

    return compute_cell_ids(vector)


def _assign_block(cells: Cells) -> Column:
    """Hash each entry to an offset in its cell's range, then split the offsets into equal blocks."""
    starts = cells.starts()

    @arrow_udf("bigint")
    def compute_block_ids(cell: pa.Array, id_hash: pa.Array) -> pa.Array:
        cell = cell.to_numpy()
        id_hash = id_hash.to_numpy()
        return pa.array(
            (starts[cell] + id_hash % cells.counts[cell]) // cells.block_rows
        )

    return compute_block_ids("cell", xxhash64("id"))


def _probe(
    cells: Cells, candidates: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and probed block, listing the cells to scan in that block."""
    counts = cells.counts.tolist()
    starts = cells.starts().tolist()
    block_rows = cells.block_rows
    for batch in batches:
        for query_id, vector in zip(
            iter_values(batch["id"]), iter_arrays(batch["vector"])
        ):
            cells_by_block, num_entries = defaultdict(list), 0
            for cell in filter(counts.__getitem__, cells.nearest_first(vector)):
                first = starts[cell]
                last = starts[cell] + counts[cell] - 1
                for block in range(first // block_rows, last // block_rows + 1):
                    cells_by_block[block].append(cell)
                if (num_entries := num_entries + counts[cell]) >= candidates:
                    break
            columns = {
                "block": pa.array(list(cells_by_block), pa.int64()),
                "id": np.full(len(cells_by_block), query_id),
                "vector": to_list_array([vector] * len(cells_by_block), np.float64),
                "cells": pa.array(list(cells_by_block.values()), pa.list_(pa.int32())),
            }
            yield pa.record_batch(columns)


def _rerank(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each probe's top-``k`` candidates. Input must be sorted by block, entries first."""
    block, entry_batches = None, []
    for run in _split_by_block_and_kind(batches):
        if run["block"][0] != block:
            block, entry_batches = run["block"][0], []
        if run["cell"][0].is_valid:
            entry_batches.append(run)
        elif entry_batches:
            yield _top_k_per_probe(pa.concat_batches(entry_batches), run, k)


def _split_by_block_and_kind(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_keys = 2 * batch["block"].to_numpy() + np.asarray(batch["cell"].is_null())
        bounds = np.flatnonzero(np.diff(run_keys, prepend=-1, append=-1))
        yield from (
            batch.slice(start, end - start) for start, end in zip(bounds, bounds[1:])
        )


def _top_k_per_probe(
    entries: pa.RecordBatch, probes: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    ids = entries["id"].to_numpy()
    cell_ids = entries["cell"].to_numpy()
    vectors = _to_matrix(entries["vector"])
    top_rows = []
    scores = []
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    for query, cells in zip(
        iter_arrays(probes["vector"]), iter_arrays(probes["cells"])
    ):
        rows = np.flatnonzero(np.isin(cell_ids, cells))
        rows = rows[
            nearest_candidate_mask(
                vectors.take(rows, axis=0), squared_norms[rows], query, k + 1
            )
        ]
        distances = np.linalg.norm(vectors[rows] - query, axis=1)
        nearest = np.lexsort([ids[rows], distances])[: k + 1]
        top_rows.append(rows[nearest])
        scores.append(distances[nearest])
    query_ids = np.repeat(probes["id"].to_numpy(), [len(rows) for rows in top_rows])
    rows, score = np.concatenate(top_rows), np.concatenate(scores)
    columns = {
        "query_id": query_ids,
        "vec_id": ids[rows],
        "score": score,
        "cell": cell_ids[rows],
    }
    return pa.record_batch(columns).filter(query_ids != ids[rows])


def _probe_depths(
    cells: Cells, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the number of entries a query scans before reaching each of its target cells."""
    for batch in batches:
        for vector, target_cells in zip(
            iter_arrays(batch["vector"]), iter_arrays(batch["cells"])
        ):
            probe_order = np.fromiter(cells.nearest_first(vector), np.int64)
            depths = np.empty_like(cells.counts)
            depths[probe_order] = (
                np.cumsum(cells.counts[probe_order]) - cells.counts[probe_order]
            )
            yield pa.record_batch({"depth": depths[target_cells]})
