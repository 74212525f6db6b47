"""Five-stage pipeline that turns raw documents into training tokens.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
the ``documents``, ``labels`` and ``benchmark`` Parquet tables. A stage processes the full output
of the previous one. All but the last preserve their input columns, whatever their names, and all
accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatch.llm import (
    bpe,
    corpus,
    decontamination,
    jaccard_join,
    line_dedup,
    toxicity,
)
from kerbwatch.sources.scratch import materialize, release, releasing_tables
from kerbwatch.sources.tables import read_input


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled data in ``sf_dir``.

    Null and empty texts are classified like any other text with no informative words.
    """
    training_docs = read_input(spark, sf_dir, "documents")
    chain = toxicity.train_chain(training_docs, read_input(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, chain)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and recompute ``n_chars``.

    Documents left with no words are dropped. Those that were already null or empty are kept.
    """
    deduplicated = line_dedup.drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles).

    Null and empty texts are never clustered and are kept. Duplicate rows are reduced to one.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return decontamination.drop_contaminated(
        docs, read_input(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` per document; null text has no tokens."""
    encoded = bpe.encode(docs.select("doc_id", "text"), bpe.load_vocabulary())
    return encoded.select(
        "doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared checkpoint directory and released
    once the next stage has consumed it.
    """
    docs = read_input(spark, sf_dir, "documents")
    with corpus.workspace(spark):
        for name, stage in STAGES:
            with releasing_tables() as temp_tables:
                stage_input, docs = docs, materialize(stage(spark, docs, sf_dir), name)
                temp_tables.remove(docs)
            release(stage_input)
    return docs
