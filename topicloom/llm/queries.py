"""Predefined queries that run the corpus operators on a directory of Parquet tables, plus shared helpers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm.block_max_search import exact_top_k
from topicloom.llm.decontamination import find_contamination, remove_spans
from topicloom.llm.hard_negatives import Mining, mine_hard_negatives
from topicloom.llm.jaccard_join import jaccard_join
from topicloom.llm.manifest import build_manifest, sibling_digests
from topicloom.llm.masked_lm import fit_masked_model
from topicloom.llm.mixing import MixTarget, mix_sources
from topicloom.llm.nearest_neighbours import nearest_neighbours
from topicloom.llm.piece_codec import encode
from topicloom.llm.piece_model import PieceModel, load_piece_model
from topicloom.llm.quality import QualityModel, fit_and_score, fit_quality
from topicloom.llm.secret_scan import count_corpus_words, fit_secret_scanner
from topicloom.llm.suffix_dedup import remove_duplicate_substrings

QUALITY_THRESHOLD = 0.7
MIX_TARGET = MixTarget(entropy=0.98, max_epochs=2.0, budget_share=0.9)
PIECE_MODEL_FILE = "piece_bpe_32k.model"

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_HELD_OUT = "crc32(CAST(string(doc_id) AS binary)) % 4 <=> 2"
_IS_TRUSTED = f"quality = 1 AND NOT {_HELD_OUT}"
_IS_QUERY = "vec_id % 20 = 0"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB instead of the default 64 MB, unless the session already sets a size.

    Both the JVM and reused Python workers retain the memory of their largest batch, which accumulates across stages.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    set_default_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the tokenizer from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return load_piece_model(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a quality model with positive labels as the trusted set, holding out 25%. Negative labels are unused."""
    return fit_quality(docs, labels.filter(_IS_TRUSTED))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and link count at 85% Jaccard similarity of four-word shingles."""
    return jaccard_join(
        read_corpus_table(spark, data_dir, "documents"), words=4, percent=85
    )


def exact_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 20 matches by quantised inner product for every 20th vector."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return exact_top_k(vectors, vectors.filter(_IS_QUERY), k=20, scale=64)


def approximate_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 approximate nearest neighbours for every 20th vector, using hash-based search."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(_IS_QUERY), k=20)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document and check that decoding the token ids restores its text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode(docs, piece_model(), verify=True)
    return encoded.selectExpr(
        "doc_id", "array_size(ids) AS n_tokens", "ids", "round_trip"
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and return each document with its removal statistics.

    A duplicate passage of more than 50 short words can fall below 400 bytes. ``n_passage_words`` also counts those.
    """
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), length=400, passage_words=51
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "n_passage_words",
        "n_passage_words > 0 AS has_repeated_passage",
        "spans",
        "text",
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample documents to a near-uniform source distribution, returning one row per sampled occurrence."""
    return mix_sources(
        read_corpus_table(spark, data_dir, "documents"), MIX_TARGET
    ).documents


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = fit_and_score(docs, labels.filter(_IS_TRUSTED)).selectExpr(
        "doc_id", f"{_HELD_OUT} AS held_out", "score"
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def secrets_in_documents(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Scan documents for credentials with a random forest trained on labelled ``findings``."""
    return fit_secret_scanner(findings, count_corpus_words(docs)).scan(docs)


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a masked language model fitted on the whole corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return fit_masked_model(docs).score(docs)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark and remove the contaminated spans."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return remove_spans(
        find_contamination(docs.select("doc_id", "text"), benchmark, words=10)
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "text",
    )


def manifest_audit(docs: DataFrame, docs_to_verify: DataFrame) -> DataFrame:
    """Build the manifest of ``docs`` and check each document in ``docs_to_verify`` against its Merkle root."""
    return (
        build_manifest(docs, fan_out=16)
        .verify(docs_to_verify)
        .withColumn("proof_sha256", F.sha2(sibling_digests("proof"), 256))
        .select(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            "proof_sha256",
            "folded_root",
            "verified",
        )
    )


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """For every 100th vector and each of its five positives, mine ten negatives at 30-90% of the positive's score."""
    config = Mining(
        positives=5, negatives=10, low_percent=30, high_percent=90, scale=256
    )
    return mine_hard_negatives(vectors, vectors.filter("vec_id % 100 = 0"), config)


def refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from the current text."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
