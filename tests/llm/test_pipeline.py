"""Test the corpus pipeline on injected defects and edge-case inputs. All texts are synthetic."""

import random

import pytest

import corpus_pipeline
from kerbwatch.llm import bpe
from kerbwatch.sources.scratch import materialize
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    LABELS_SCHEMA,
    documents,
    collect_sorted,
    random_words,
)
from tests.llm.test_odd_tables import EDGE_CASE_ROWS, make_edge_case_documents
from tests.support import make_df

RNG = random.Random(14)


def random_line(n_words: int = 30) -> str:
    return " ".join(random_words(RNG, n_words))


CLEAN = [random_line(80) for _ in range(40)]
TOXIC_TEXTS = [f"{random_line()} you idiot {random_line()}" for _ in range(10)]
FOOTER = "\n".join(random_line(5) for _ in range(3))
QUESTION = random_line(12)
OPENINGS = [random_line(), random_line()]
INJECTED_TEXTS = [
    f"{OPENINGS[0]}\n{FOOTER}",
    f"{OPENINGS[1]}\n{FOOTER}",
    FOOTER,
    CLEAN[0],
    f"{CLEAN[1]} and more",
    f"{random_line()} {QUESTION.title()}? {random_line()}",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": documents(spark, CLEAN + TOXIC_TEXTS + INJECTED_TEXTS),
        "labels": make_df(
            spark, [(n, 1, int(n >= 40)) for n in range(48)], LABELS_SCHEMA
        ),
        "benchmark": make_df(spark, [(1, QUESTION)], BENCHMARK_SCHEMA),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_removes_injected_defects_and_tokens_decode_to_remaining_text(spark, folder):
    tokens_df = corpus_pipeline.run(spark, folder)

    actual = collect_sorted(bpe.decode(tokens_df, bpe.load_vocabulary()))

    assert [bytes(row.decoded).decode() for row in actual] == [
        *CLEAN,
        INJECTED_TEXTS[0],
        OPENINGS[1],
    ]
    assert all(row.n_tokens == len(row.token_ids) for row in actual)


def test_stages_handle_edge_cases_and_filters_preserve_schema(spark, folder):
    docs = make_edge_case_documents(spark)
    all_sources = {row[3] for row in EDGE_CASE_ROWS}

    *filtered_dfs, tokens_df = (
        stage(spark, docs, folder) for _, stage in corpus_pipeline.STAGES
    )

    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)
    non_toxic, line_deduped, doc_deduped, decontaminated = (
        df.collect() for df in filtered_dfs
    )
    assert (
        {row.source for row in non_toxic}
        == {row.source for row in decontaminated}
        == all_sources
    )
    assert {row.source for row in line_deduped} == all_sources - {"no id"}
    assert all(
        row.n_chars == len(row.text) for row in line_deduped if row.text is not None
    )
    assert all_sources - {row.source for row in doc_deduped} in (
        {"no id", "first"},
        {"no id", "repeated"},
    )
    assert (
        sorted(row.n_tokens > 0 for row in tokens_df.collect())
        == [False] * 3 + [True] * 5
    )


def test_all_stages_handle_empty_input(spark, folder):
    docs = make_edge_case_documents(spark, [])

    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder), name)

    assert (docs.columns, docs.count()) == (["doc_id", "token_ids", "n_tokens"], 0)
