"""Predefined text processing jobs, each called with ``(spark, data_dir)``.

The data directory contains the Parquet tables ``documents`` (doc_id, text, lang), ``labels``
(doc_id, quality, toxic) and ``benchmark`` (item_id, text). Each job returns one row per document.
"""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatch.llm import (
    batches,
    bpe,
    corpus,
    decontamination,
    jaccard_join,
    kneser_ney,
    licenses,
    line_dedup,
    perplexity,
    pii,
    quality_rules,
    substring_dedup,
    toxicity,
)
from kerbwatch.sources.tables import read_input


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each cleaned text with its removed spans."""
    deduplicated = substring_dedup.remove_repeated_passages(
        _read_documents(spark, data_dir)
    )
    return deduplicated.select("doc_id", "text", "n_removed_chars", "removed")


def quality_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, similarity to trusted text and ``kept`` flag."""
    docs = _read_documents(spark, data_dir)
    classified = quality_rules.apply_quality_rules(
        docs, _load_trusted_documents(docs, data_dir)
    )
    return classified.select(
        "doc_id", *quality_rules.TEXT_COUNTS, "base_failed", "kept", "log_ratio"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    docs = _read_documents(spark, data_dir)
    return jaccard_join.jaccard_components(docs, shingle_words=3, threshold=0.9)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licence and the paragraphs that declare it."""
    docs = _read_documents(spark, data_dir)
    scanned = licenses.scan_licenses(docs, licenses.train_license_model(docs))
    return scanned.select("doc_id", "license", "licenses", "notices")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier chain trained on the labelled documents."""
    docs = _read_documents(spark, data_dir)
    chain = toxicity.train_chain(docs, read_input(spark, data_dir, "labels"))
    scored = toxicity.score_toxicity(docs, chain)
    return scored.select("doc_id", "toxic", "toxicity", "category_scores")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines and report which lines were removed from each text."""
    deduplicated = line_dedup.remove_repeated_lines(_read_documents(spark, data_dir))
    return deduplicated.select("doc_id", "text", "n_removed_lines", "removed_lines")


def perplexity_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document by its perplexity under a model trained on the trusted documents."""
    docs = _read_documents(spark, data_dir)
    classified = perplexity.classify_by_perplexity(
        docs, kneser_ney.train(_load_trusted_documents(docs, data_dir))
    )
    return classified.select("doc_id", "lang", "perplexity", "threshold", "kept")


def pseudonymised_texts(
    spark: SparkSession, data_dir: str, secret_key: bytes | None = None
) -> DataFrame:
    """Replace PII with surrogates and return each text with its replaced spans."""
    pseudonymised = pii.replace_with_surrogates(
        _read_documents(spark, data_dir), secret_key
    )
    return pseudonymised.select("doc_id", "text", "n_replaced", "replaced")


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each text's token count and checksums of its token ids and decoded bytes."""
    vocabulary = bpe.load_vocabulary(rank_file)
    encoded = bpe.encode(_read_documents(spark, data_dir), vocabulary)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        batches.chunked_arrow_udf(_id_checksums, pa.string())("token_ids").alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decoded_bytes(F.col("token_ids"), vocabulary), 256).alias(
            "decoded_sha256"
        ),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a checksum of the matched item ids."""
    benchmark = read_input(spark, data_dir, "benchmark")
    annotated = decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return annotated.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "documents")


def _load_trusted_documents(docs: DataFrame, data_dir: str) -> DataFrame:
    return corpus.trusted_documents(
        docs, read_input(docs.sparkSession, data_dir, "labels")
    )


def _id_checksums(token_ids: pa.Array) -> pa.Array:
    """Compute the SHA-256 of each id list, encoded as little-endian unsigned 32-bit integers."""
    end_offsets = np.cumsum(pc.list_value_length(token_ids).to_numpy())
    id_lists = np.split(token_ids.flatten().to_numpy().astype("<u4"), end_offsets[:-1])
    return pa.array([hashlib.sha256(ids).hexdigest() for ids in id_lists])
