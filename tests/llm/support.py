"""Test helpers for small document DataFrames. All generated text is synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id long, text string"

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouä"]


def documents(
    spark: SparkSession, texts: Sequence[str | None], lang: str = "en"
) -> DataFrame:
    """Build a multi-partition documents DataFrame with sequential IDs starting at 0."""
    rows = [
        (doc_id, text, lang, "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3, "doc_id")


def collect_column(df: DataFrame, column_name: str) -> list:
    """Collect the values of one column, ordered by ``doc_id``."""
    return [row[column_name] for row in collect_sorted(df)]


def collect_sorted(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words that are unlikely to repeat."""
    return ["".join(rng.choices(_SYLLABLES, k=3)) for _ in range(count)]


def random_text(rng: random.Random, count: int) -> str:
    """Generate text from a Markov chain with a small vocabulary and skewed transitions."""
    word_index = rng.randrange(len(_SYLLABLES))
    words = []
    for _ in range(count):
        word_index = (word_index * 7 + int(rng.expovariate(0.4))) % len(_SYLLABLES)
        words.append(_SYLLABLES[word_index] * 2)
    return " ".join(words)


def without(text: str, spans: Sequence[tuple[int, int]]) -> str:
    """Return ``text`` with the given spans removed. The spans must be sorted."""
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return "".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2], strict=True)
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))
