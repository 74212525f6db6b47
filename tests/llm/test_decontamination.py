"""Test benchmark overlap against hand-computed, SQL and brute-force results on synthetic text."""

import random
import re

import pytest

from kerbwatch.llm import queries, sql
from kerbwatch.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    collect_column,
    documents,
    collect_sorted,
)
from tests.support import assert_same_table, make_df


def words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_contamination(text: str, items: list[tuple], window: int) -> tuple:
    doc_words = words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = words(item_text)
        ngram_size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(doc_words) - ngram_size + 1 if ngram_size else 0):
            if tuple(doc_words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(doc_words),
        len(matched_positions),
        sorted(matched_item_ids - {None}),
        bool(matched_positions),
    )


@pytest.mark.parametrize(
    "most_bytes", [MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_contamination_matches_brute_force(spark, spark_conf, most_bytes):
    spark_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(13)

    def make_text(count: int) -> str:
        sampled_words = rng.choices(
            ["a", "A", "b", "c", "7", "é", "É", "ß", "SS", "x y"], k=count
        )
        return "".join(
            word + rng.choice([" ", ", ", "\n", "_", "-"]) for word in sampled_words
        )

    items = [(n % 9, make_text(rng.randint(2, 12))) for n in range(12)]
    items += [(None, make_text(6)), (20, None), (21, "?!"), (22, "Lonely"), items[0]]
    texts = [make_text(rng.randrange(30)) for _ in range(60)] + [
        make_text(1500),
        "so LONELY",
        None,
    ]
    texts += ["z " * count + items[1][1] for count in range(250, 258)]

    benchmark_df = make_df(spark, items, BENCHMARK_SCHEMA)
    result_df = find_contamination(documents(spark, texts), benchmark_df, 4, most_bytes)

    actual = [
        (r.n_words, r.n_hit, r.item_ids, r.contaminated)
        for r in collect_sorted(result_df)
    ]
    assert actual == [brute_force_contamination(text, items, 4) for text in texts]


def test_removes_contaminated_spans_or_whole_documents(spark):
    benchmark_df = make_df(
        spark, [(1, "What is two plus two, really?")], BENCHMARK_SCHEMA
    )
    texts = [
        "🙂 Quiz: WHAT is two-plus two? Fine. Plus two really",
        "what is two",
        "is two",
        None,
    ]
    docs_df = documents(spark, texts)

    cleaned_rows = collect_sorted(
        remove_contaminated_spans(docs_df, benchmark_df, window=3)
    )

    assert [row.text for row in cleaned_rows] == [
        "🙂 Quiz: ? Fine. ",
        "",
        "is two",
        None,
    ]
    spans = [list(map(tuple, row.removed)) for row in cleaned_rows]
    assert spans == [[(8, 28), (36, 51)], [(0, 11)], [], []]
    assert collect_column(
        drop_contaminated(docs_df, benchmark_df, window=3), "text"
    ) == ["is two", None]


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        documents(spark, ["some words"]), make_df(spark, [], BENCHMARK_SCHEMA)
    )

    assert collect_column(result_df, "contaminated") == [False]


def test_benchmark_overlap_matches_reference_sql(spark, duck, data_dir):
    expected = duck.sql(sql.BENCHMARK_OVERLAP).to_arrow_table()

    assert any(expected["contaminated"].to_pylist())
    assert_same_table(queries.benchmark_overlap(spark, data_dir), expected)
