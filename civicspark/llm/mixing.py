"""Mix sources to target weights using hash-threshold sampling, without sorting any documents.

A source's target consists of a number of full passes plus a remainder. The remainder is filled by
the documents whose hash is below a threshold. To find it, word counts are aggregated by source
and hash bucket, and only the bucket where the running total reaches the remainder is subdivided.
The hash doesn't depend on the budget, so a smaller mix is always a subset of a larger one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    col,
    explode,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from civicspark.llm.texts import WORD
from civicspark.operators.relational import create_literal_frame, require_between
from civicspark.schemas import DOUBLE, LONG, TEXT, columns
from civicspark.session import materialize

# Limit the plan size because it is broadcast. It has one row per source and budget.
MAX_PLAN_ROWS = 200_000

_HASH_BITS = 60
_BUCKET_BITS = 12
_PLAN_SCHEMA = columns(
    planned=TEXT,
    share=DOUBLE,
    source_size=LONG,
    target=DOUBLE,
    passes=LONG,
    remainder=DOUBLE,
    threshold=LONG,
)

# Takes the sources in code point order, nulls last, and returns a weight for each.
WeightFunction = Callable[[Sequence[str | None]], Mapping[str | None, float]]


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    shares: Sequence[float] = (1.0,),
    max_passes: int = 3,
) -> DataFrame:
    """Return the number of sampled ``copies`` and words ``taken`` for every row and budget.

    A budget is a ``share`` of the total word count. The other columns are ``doc_id``, ``source``,
    ``size``, ``source_size`` and ``target``. Documents are never split, so a source misses its
    target by at most half a document. Null is treated as its own source, a null text has zero
    words, and rows with the same id and text are included or excluded together.
    """
    doc_sizes = materialize(docs.select("doc_id", *_sampling_columns()))
    mixed = _with_copies(
        doc_sizes, _build_mix_plan(doc_sizes, weight_fn, shares, max_passes)
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "share",
        "copies",
    )


def mixed_documents(
    docs: DataFrame, weight_fn: WeightFunction, share: float = 1.0, max_passes: int = 3
) -> DataFrame:
    """Return the mixed corpus, with one full row per sampled copy. No text is shuffled."""
    plan = _build_mix_plan(
        materialize(docs.select(*_sampling_columns())), weight_fn, [share], max_passes
    )
    mixed = _with_copies(
        docs.select(struct("*").alias("row"), *_sampling_columns()), plan
    )
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return mixed.select("row", exploded_copies).select("row.*")


def capped_targets(
    budget: Fraction,
    weights: Mapping[str | None, float],
    caps: Mapping[str | None, int],
) -> dict[str | None, Fraction]:
    """Allocate a budget by weight, redistributing any excess over a cap to the other sources.

    Sources without a weight get zero. Budget beyond what the caps allow is left unallocated.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights can't be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in caps if weights.get(source)
    }
    targets = dict.fromkeys(caps, Fraction())
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        targets[source] = min(
            Fraction(caps[source]), budget * active_weights[source] / remaining_weight
        )
        budget -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def _sampling_columns() -> list[Column]:
    word_count = zeroifnull(regexp_count("text", lit(WORD))).cast("long")
    doc_hash = shiftrightunsigned(xxhash64("doc_id", "text"), 64 - _HASH_BITS)
    return [col("source"), word_count.alias("size"), doc_hash.alias("lot")]


def _build_mix_plan(
    doc_sizes: DataFrame,
    weight_fn: WeightFunction,
    shares: Sequence[float],
    max_passes: int,
) -> list[dict]:
    """Compute the full ``passes`` and remainder hash ``threshold`` for each source and budget."""
    require_between("max_passes", max_passes, 1, 1000)
    if not shares or min(shares) < 0:
        raise ValueError("give at least one share, and no negative one")
    totals = (
        doc_sizes.groupBy("source").agg(F.sum("size")).orderBy(asc_nulls_last("source"))
    )
    source_sizes = dict(totals.limit(MAX_PLAN_ROWS + 1).collect())
    require_between(
        "sources times budgets", len(source_sizes) * len(shares), 0, MAX_PLAN_ROWS
    )

    weights, plan = weight_fn(list(source_sizes)), []
    caps = {source: max_passes * size for source, size in source_sizes.items()}
    for share in sorted(set(map(float, shares))):
        targets = capped_targets(
            Fraction(share) * sum(source_sizes.values()), weights, caps
        )
        for source, target in targets.items():
            passes, remainder = divmod(target, source_sizes[source] or 1)
            allocation = {
                "target": float(target),
                "passes": passes,
                "remainder": float(remainder),
            }
            source_info = {
                "planned": source,
                "share": share,
                "source_size": source_sizes[source],
            }
            plan.append(source_info | allocation | {"threshold": 0})
    _refine_thresholds(doc_sizes, [row for row in plan if row["remainder"]])
    return plan


def _refine_thresholds(doc_sizes: DataFrame, pending: list[dict]) -> None:
    """Refine each threshold in place until its boundary bucket contains a single hash value."""
    for shift in reversed(range(0, _HASH_BITS, _BUCKET_BITS)):
        if not pending:
            return
        rows_by_key, pending = {
            (row["planned"], row["share"]): row for row in pending
        }, []
        for bucket in _boundary_buckets(doc_sizes, list(rows_by_key.values()), shift):
            row = rows_by_key[bucket.source, bucket.share]
            row["remainder"] -= bucket.before
            row["threshold"] = bucket.least >> shift << shift
            if bucket.least < bucket.greatest:
                pending.append(row)
            elif 2 * row["remainder"] >= bucket.words:
                row["threshold"] = bucket.least + 1
            else:
                row["threshold"] = bucket.least


def _boundary_buckets(doc_sizes: DataFrame, plan: list[dict], shift: int) -> list[Row]:
    """Return, for each threshold, the sub-bucket where the running total reaches the remainder."""
    doc_hash = col("lot")
    parent_shift = shift + _BUCKET_BITS
    histogram = (
        _join_plan(doc_sizes.filter(col("size") > 0), plan)
        .filter(
            shiftright(doc_hash, parent_shift) == shiftright("threshold", parent_shift)
        )
        .groupBy(
            "source", "share", "remainder", shiftright(doc_hash, shift).alias("bucket")
        )
        .agg(
            F.sum("size").alias("words"),
            F.min(doc_hash).alias("least"),
            F.max(doc_hash).alias("greatest"),
        )
    )
    running_total = F.sum("words").over(
        Window.partitionBy("source", "share").orderBy("bucket")
    )
    before = col("before")
    remainder = col("remainder")
    cumulative = histogram.withColumn("before", running_total - col("words"))
    return cumulative.filter(
        (before < remainder) & (remainder <= before + col("words"))
    ).collect()


def _with_copies(df: DataFrame, plan: list[dict]) -> DataFrame:
    in_remainder = (col("lot") < col("threshold")).cast("long")
    return _join_plan(df, plan).withColumn("copies", col("passes") + in_remainder)


def _join_plan(df: DataFrame, plan: list[dict]) -> DataFrame:
    plan_df = broadcast(create_literal_frame(df.sparkSession, plan, _PLAN_SCHEMA))
    return df.join(plan_df, col("source").eqNullSafe(col("planned")))
