"""Test every operator on nulls, empty and long texts, duplicates, name collisions and empty input.

All texts are synthetic.
"""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from kerbwatch.llm import (
    bpe,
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
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    random_text,
    random_words,
)
from tests.support import make_df

SHARED_TEXT = "\n".join(
    " ".join(random_words(random.Random(n), 20)) + "." for n in range(4)
)
LONG_TEXT = "\n".join(random_text(random.Random(n), 100) for n in range(1_000))
FOOTER = f"\nAll rights reserved.\nWrite to jo@example.com.\n{SHARED_TEXT}"
EDGE_CASE_ROWS = [
    (1, SHARED_TEXT, "en", "first", 0),
    (1, SHARED_TEXT, "en", "repeated", 0),
    (None, SHARED_TEXT, None, "no id", None),
    (2, None, "en", "null", None),
    (3, "", "de", "empty", 0),
    (3, " \n\t\n", "de", "blank", 4),
    (4, LONG_TEXT + FOOTER, "en", "long", 0),
    (None, None, None, None, None),
]
# Names that collide, ignoring case, with the operators' output or temporary columns.
CONFLICTING_COLUMNS = (
    "key _key _KEY_ _finding _value _cut _turn _whole _draws _language rank digest position words "
    "size set_id bucket count removed n_words kept threshold perplexity toxic license token_ids "
    "replaced item_ids a.b"
).split()


def make_edge_case_documents(spark, rows=EDGE_CASE_ROWS):
    extra_columns = [F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS]
    return make_df(spark, rows, DOCUMENTS_SCHEMA).select("*", *extra_columns)


def with_chain(docs):
    labels = [
        (1, 1, 0),
        (1, None, None),
        (2, 0, 0),
        (3, 0, 0),
        (None, 1, 1),
        (99, 1, 1),
    ]
    chain = toxicity.train_chain(
        docs, make_df(docs.sparkSession, labels, LABELS_SCHEMA)
    )
    return toxicity.score_toxicity(docs, chain)


def with_benchmark(docs):
    benchmark = make_df(
        docs.sparkSession,
        [(5, SHARED_TEXT), (5, SHARED_TEXT), (None, None)],
        BENCHMARK_SCHEMA,
    )
    return decontamination.find_contamination(docs, benchmark)


# Each case is (operator, output column, expected values for the rows "first" through "long").
CASES = {
    "passages": (
        substring_dedup.remove_repeated_passages,
        "n_removed_chars",
        [0, 0, len(SHARED_TEXT), 0, 0, 0, len(SHARED_TEXT)],
    ),
    "lines": (
        line_dedup.remove_repeated_lines,
        "n_removed_lines",
        [0, 0, 4, 0, 0, 0, 4],
    ),
    "rules": (
        lambda docs: quality_rules.apply_quality_rules(docs, docs),
        "n_words",
        [80, 80, 80, 0, 0, 0, 100_086],
    ),
    "perplexity": (
        lambda docs: perplexity.classify_by_perplexity(
            docs, kneser_ney.train(docs), 1.0, passes=1
        ),
        "kept",
        [True, True, True, False, False, False, True],
    ),
    "licenses": (
        lambda docs: licenses.scan_licenses(docs, licenses.train_license_model(docs)),
        "license",
        ["unknown"] * 6 + ["proprietary"],
    ),
    "toxicity": (with_chain, "toxic", [False] * 7),
    "surrogates": (pii.replace_with_surrogates, "n_replaced", [0] * 6 + [1]),
    "benchmark": (with_benchmark, "n_hit", [80, 80, 80, 0, 0, 0, 80]),
    "tokens": (
        lambda docs: bpe.decode(
            bpe.encode(docs, bpe.load_vocabulary()), bpe.load_vocabulary()
        ),
        "decoded",
        [(text or "").encode() for _, text, *_ in EDGE_CASE_ROWS[:7]],
    ),
}
OPERATORS = {name: case[0] for name, case in CASES.items()}
OPERATORS["jaccard"] = jaccard_join.jaccard_components


@pytest.fixture(scope="module")
def results(spark):
    """Compute each operator's dtypes and rows concurrently, as one job leaves most cores idle."""

    def run_operator(name: str, rows: list) -> tuple[list, list]:
        result_df = OPERATORS[name](make_edge_case_documents(spark, rows))
        return result_df.dtypes, result_df.collect()

    pool = ThreadPoolExecutor(4)
    yield {
        name: [pool.submit(run_operator, name, rows) for rows in (EDGE_CASE_ROWS, [])]
        for name in OPERATORS
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_operator_handles_edge_cases_and_preserves_other_columns(results, name):
    _, actual = results[name][0].result()
    _, output_column, expected = CASES[name]

    by_source = {row.source: row for row in actual}
    assert len(actual) == len(by_source) == len(EDGE_CASE_ROWS)
    assert [by_source[row[3]][output_column] for row in EDGE_CASE_ROWS[:7]] == expected
    assert [by_source[source].text for source in ("null", "empty", None)] == [
        None,
        "",
        None,
    ]
    assert {
        row[column] for row in actual for column in [*CONFLICTING_COLUMNS[:18], "a.b"]
    } == {"mine"}


def test_jaccard_join_handles_edge_cases(results):
    _, actual = results["jaccard"][0].result()

    summary = [(row.doc_id, row.component_id, row.n_links) for row in actual]
    duplicates = [(1, 1, 2), (1, 1, 2), (None, 1, 2)]
    singletons = [(2, 2, 0), (3, 3, 0), (3, 3, 0), (4, 4, 0), (None, None, 0)]
    assert sorted(summary, key=str) == sorted(duplicates + singletons, key=str)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows_with_same_schema(results, name):
    (dtypes, _), (empty_dtypes, empty_rows) = (
        future.result() for future in results[name]
    )

    assert (empty_dtypes, empty_rows) == (dtypes, [])
