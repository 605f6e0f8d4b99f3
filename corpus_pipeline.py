"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT

TABLES is the directory containing `documents`, `labels` and `benchmark`. Each stage consumes the
full output of the previous one, and all but the last preserve the columns of `documents`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from fundtide.llm.corpus import read_corpus
from fundtide.llm.decontamination import drop_contaminated
from fundtide.llm.jaccard_join import drop_near_duplicates
from fundtide.llm.quality_rules import drop_low_quality
from fundtide.llm.queries import pack_for_training
from fundtide.llm.secret_scan import find_secrets, redact_secrets
from fundtide.session import build_session
from fundtide.storage import scratch, stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or their isolation forest."""
    return drop_low_quality(docs, read_corpus(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% Jaccard similarity on 5-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder, without dropping any documents."""
    return redact_secrets(docs, find_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack each chunk, with its token ids, into a training sequence."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    *cleaning_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    with scratch(spark) as materialize:
        for stage_fn in cleaning_stages:
            docs = materialize(stage_fn(spark, docs, sf_dir))
        return stage(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a text corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
