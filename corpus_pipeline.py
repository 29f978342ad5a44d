"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its result is
checkpointed to Parquet, so losing an executor recomputes at most part of one stage.

    spark-submit corpus_pipeline.py DATA OUTPUT [--sequences] [--resume]
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from civicspark.folders import Folders
from civicspark.llm import mixing, packing, quality, queries, repeats, simhash
from civicspark.llm.inputs import read_documents
from civicspark.llm.tokens import Encoding
from civicspark.session import build_session, scratch_folder
from civicspark.sources.inputs import repartition_documents

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labels in ``sf_dir`` and drop low-scoring documents.

    Null text is scored as an empty string. If there are no usable labels, all rows are kept.
    """
    docs = repartition_documents(docs)
    score = quality.quality_score(queries.quality_model(docs, sf_dir))
    return docs.filter(score >= quality.THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row per SimHash cluster. Also deduplicates exact copies and wordless texts."""
    return simhash.drop_near_duplicates(repartition_documents(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines and passages, and drop documents that contained nothing else.

    ``n_chars`` is recomputed, and is null for null text.
    """
    deduped_df = repeats.deduplicate_passages(repartition_documents(docs))
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its weight. Upsampled rows keep their original ID."""
    return mixing.mixed_documents(docs, queries.rotating_weights)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences. Duplicate rows are packed once per copy."""
    encoding = Encoding.from_file(queries.TOKENIZER_FILE, queries.PACKED_END_ID)
    return packing.pack_documents(repartition_documents(docs), encoding)


def padded_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Like ``pack_sequences``, but return one row of token IDs per sequence, padded with EOS."""
    encoding = Encoding.from_file(queries.TOKENIZER_FILE, queries.PACKED_END_ID)
    packed_df = packing.pack_documents(
        repartition_documents(docs), encoding, with_ids=True
    )
    return packing.build_sequences(packed_df, pad_id=encoding.end_id)


STAGES = [
    ("quality_filter", keep_good_documents),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
    stages: Sequence[Stage] | None = None,
) -> DataFrame:
    """Run the stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes a new subdirectory of ``output_dir``, which defaults to a scratch directory on
    shared storage. ``resume`` continues an interrupted run, whose input must not have changed:
    completed stages are reused, and an incomplete stage is rerun into ``<name>-2``, leaving its
    partial output in place.
    """
    docs = read_documents(spark, sf_dir)
    output_dir = output_dir or scratch_folder(spark, "corpus")
    for name, stage in stages or STAGES:
        stage_path = f"{output_dir}/{name}"
        is_complete = False
        if resume:
            stage_path, is_complete = _resolve_attempt_path(spark, stage_path)
        if not is_complete:
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack documents."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a shared folder, which gets a subfolder for each stage"
    )
    parser.add_argument(
        "--sequences", action="store_true", help="end with padded rows of ids"
    )
    parser.add_argument(
        "--resume", action="store_true", help="keep the stages that are finished"
    )
    args = parser.parse_args(argv)
    stages = (
        [*STAGES[:-1], ("sequences", padded_sequences)] if args.sequences else STAGES
    )
    run(build_session(), args.data, args.output, args.resume, stages)


def _resolve_attempt_path(spark: SparkSession, base_path: str) -> tuple[str, bool]:
    """Return ``(path, is_complete)`` for a stage's successful attempt, or the next unused path."""
    fs = Folders(spark, base_path)
    path = base_path
    attempts = count(2)
    while fs.exists(path):
        if fs.exists(f"{path}/_SUCCESS"):
            return path, True
        path = f"{base_path}-{next(attempts)}"
    return path, False


if __name__ == "__main__":
    main()
