"""Runs each corpus operator with production settings, as a function of `(spark, data_dir)`.

Results contain checksums and digests instead of token ids and spans, so that two runs can be
compared cheaply. The underlying operators return the full data.
"""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fundtide.llm import secret_scan
from fundtide.llm.corpus import in_fold, read_corpus
from fundtide.llm.decontamination import find_contamination
from fundtide.llm.jaccard_join import jaccard_join
from fundtide.llm.language_model import score_documents
from fundtide.llm.license_scan import scan_licenses
from fundtide.llm.packing import pack_documents
from fundtide.llm.quality_classifier import fit_quality_model, score_quality
from fundtide.llm.quality_rules import evaluate_quality
from fundtide.llm.sharding import assign_shards
from fundtide.llm.shingles import ShingleSimilarity
from fundtide.llm.url_filter import classify_urls

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
NUM_SHARDS = 40
CLOSE_COPY_SIMILARITY = ShingleSimilarity(words=3, percent=90)
QUALITY_THRESHOLD = 0.7
URL_RULES = (
    {"verdict": "allow", "host": "com", "path": "/"},
    {"verdict": "block", "host": "example.com", "path": "/en/"},
    {"verdict": "allow", "host": "www.example.com", "path": "/en/"},
    {"verdict": "block", "host": "net", "path": "/es/"},
    {"verdict": "block", "host": "net", "path": "/fr/"},
)


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` with the production tokenizer, loaded from `$TOKENIZER_DIR` by default."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack_documents(docs, tokenizer_path, EOS_TOKEN_ID, by_word=True)
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "* EXCEPT (doc_id, start, length)",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 4,096-token training sequences."""
    return pack_for_training(read_corpus(spark, data_dir)).drop("ids")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from the benchmark."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(read_corpus(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "array_join(transform(passages, p -> concat_ws(':', p.start, p.end)), ',') AS spans",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licences that each document matches in full or declares."""
    return scan_licenses(read_corpus(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity over three-word shingles."""
    return jaccard_join(read_corpus(spark, data_dir), CLOSE_COPY_SIMILARITY)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    rules = spark.createDataFrame(pa.Table.from_pylist(list(URL_RULES)))
    return classify_urls(read_corpus(spark, data_dir, "pages"), rules)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality, holding out a quarter of the labels for evaluation."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(2, 4)
    model = fit_quality_model(
        docs, read_corpus(spark, data_dir, "labels").filter(f"NOT {held_out}")
    )
    return score_quality(docs, model).selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "score",
        f"int(score >= {QUALITY_THRESHOLD}D) AS predicted",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 90% of the corpus."""
    return score_documents(read_corpus(spark, data_dir), held_out=in_fold(0, 10))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest for the generic rules.

    A span covers the rule's full match, so the span of an assignment starts at its keyword.
    """
    docs = read_corpus(spark, data_dir)
    generic_rules = secret_scan.GENERIC_RULES
    secrets = secret_scan.find_secrets(docs)
    matches = secrets.withColumn("start", secrets["match_start"])

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    count_exprs = (
        f"bigint(size(filter(spans, s -> s.kind = '{rule.kind}'))) AS n_{rule.kind}"
        for rule in generic_rules
    )
    generic_spans = format_spans(f"filter(spans, s -> s.rule < {len(generic_rules)})")
    return secret_scan.group_secrets_by_document(docs, matches).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({generic_spans}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards balanced by byte size."""
    assigned = assign_shards(read_corpus(spark, data_dir), NUM_SHARDS)
    return assigned.selectExpr(
        "* EXCEPT (shard, slot)",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the rules and isolation forest."""
    evaluated = evaluate_quality(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score"
    )
