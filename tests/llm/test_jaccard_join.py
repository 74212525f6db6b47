"""Test the Jaccard join against a brute-force all-pairs comparison. All texts are synthetic."""

import random
import re
from fractions import Fraction

import pytest

from kerbwatch.llm import queries, sql
from kerbwatch.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tests.llm.support import DOCUMENTS_SCHEMA, documents, random_words
from tests.support import assert_same_table, rows, make_df


def brute_force_jaccard_join(
    texts: list[str | None], width: int, threshold: float
) -> list[tuple]:
    shingles = []
    for text in texts:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles.append({tuple(words[start : start + width]) for start in starts})
    min_similarity = Fraction(str(threshold))
    neighbors = [
        [
            j
            for j, b in enumerate(shingles)
            if i != j and a and len(a & b) >= min_similarity * len(a | b)
        ]
        for i, a in enumerate(shingles)
    ]
    component_ids = list(range(len(shingles)))
    for _ in shingles:
        component_ids = [
            min(component_ids[j] for j in [i, *adjacent])
            for i, adjacent in enumerate(neighbors)
        ]
    return [
        (i, len(shingles[i]), component_ids[i], len(neighbors[i]))
        for i in range(len(shingles))
    ]


def make_near_duplicates(rng: random.Random) -> list[str]:
    """Generate near-duplicates by slightly editing earlier texts, with sizes at band boundaries."""
    texts = []
    for length in (3, 8, 17, 33, 66, 130, 258):
        variants = [random_words(rng, length)]
        for _ in range(30):
            words = list(rng.choice(variants))
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randrange(3)] = random_words(rng, rng.randrange(3))
            variants.append(words)
        texts += [" ".join(words) for words in variants]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "block_sets"), [(3, 0.9, 256), (5, 0.8, 4), (1, 0.3, 9)]
)
def test_components_and_link_counts_match_brute_force(
    spark, width, threshold, block_sets
):
    boundary_texts = [
        " ".join("klmnopqrstuvwxyz"[:count]) for count in (10, 11, 12, 14)
    ]
    edge_cases = [None, "", " \n", "one", "ONE\t", "one two", "É x", "é x", "one two"]
    texts = make_near_duplicates(random.Random(width)) + boundary_texts + edge_cases

    components_df = jaccard_components(
        documents(spark, texts), width, threshold, block_sets
    )

    assert rows(components_df) == brute_force_jaccard_join(texts, width, threshold)


@pytest.mark.usefixtures("losing_executors")
def test_query_matches_sql_when_shuffle_outputs_are_lost(spark, duck, data_dir):
    expected = duck.sql(sql.NEAR_DUPLICATES).to_arrow_table()

    assert_same_table(queries.near_duplicates(spark, data_dir), expected)


def test_keeps_one_row_per_component_with_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (
        " ".join(random_words(random.Random(n), 60)) for n in range(3)
    )
    input_rows = [(7, text_a), (None, text_a), (3, f"{text_a} more"), (9, None)]
    input_rows += [(5, text_b), (5, text_b), (5, text_c)]
    docs = make_df(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in input_rows],
        DOCUMENTS_SCHEMA,
    )

    actual = rows(drop_near_duplicates(docs), "doc_id", "text")

    assert actual == [
        (3, f"{text_a} more"),
        *sorted([(5, text_b), (5, text_c)]),
        (9, None),
    ]


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(documents(spark, []), threshold=0)
