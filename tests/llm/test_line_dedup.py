"""Test line deduplication against known results and brute force. All texts are synthetic."""

import random

import pytest

from kerbwatch.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from tests.llm.support import collect_column, documents, collect_sorted, random_words


def brute_force_line_dedup(texts: list[str], width: int) -> list[str]:
    seen, deduplicated = set(), []
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for start in range(len(nonblank_indices) - width + 1):
            window_indices = nonblank_indices[start : start + width]
            window = tuple(lines[i].strip() for i in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        deduplicated.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return deduplicated


@pytest.mark.parametrize("width", [1, 3, 5])
def test_winnowing_matches_brute_force(spark, width):
    rng = random.Random(width)
    source_lines = [f"line {rng.randrange(300)}" for _ in range(400)]
    texts = []
    for _ in range(60):
        lines = []
        for _ in range(rng.randrange(5)):
            start = rng.randrange(len(source_lines))
            lines += source_lines[start : start + rng.randrange(9)]
            lines += rng.choices(["", " \r", "common", " common\r"], k=rng.randrange(4))
        texts.append("\n".join(lines))
    expected = brute_force_line_dedup(texts, width)

    assert expected != texts
    assert (
        collect_column(remove_repeated_lines(documents(spark, texts), width), "text")
        == expected
    )


def test_detects_duplicate_run_whose_lines_first_occur_elsewhere(spark):
    texts = ["c\nb\na", "x\na\nb\nc", "a\nb\n\nc\ny\na\nb", "z\n" * 5 + "end"]

    actual = collect_sorted(remove_repeated_lines(documents(spark, texts)))

    assert [row.text for row in actual] == [*texts[:2], "y\na\nb", "z\nend"]
    assert [list(map(tuple, row.removed_lines)) for row in actual] == [
        [],
        [],
        [(0, 4)],
        [(1, 5)],
    ]
    assert [row.n_removed_lines for row in actual] == [0, 0, 4, 4]


def test_removes_one_or_two_duplicate_lines_with_enough_words(spark):
    rng = random.Random(17)
    long, at_threshold, short, a, b = (
        " ".join(random_words(rng, n)) for n in (150, 25, 24, 12, 13)
    )
    cases = [
        (long, long),
        (long, ""),
        (f"x\n {long}\r\ny", "x\ny"),
        (f"{a}\n{b}", f"{a}\n{b}"),
        (f"z\n{a}\n\n{b}", "z"),
        (f"{b}\n{a}", f"{b}\n{a}"),
        (f"{at_threshold}\n{short}\n{at_threshold}", f"{at_threshold}\n{short}"),
        (f" {short} ", f" {short} "),
        (f"{long}\ny\nend", "end"),
    ]
    texts, expected = map(list, zip(*cases, strict=True))
    docs = documents(spark, texts)

    assert collect_column(remove_repeated_lines(docs), "text") == expected
    assert collect_column(drop_repeated_lines(docs), "text") == [
        text for text in expected if text
    ]


def test_drops_only_documents_emptied_by_deduplication(spark):
    docs = documents(spark, ["a\nb\nc", "a\nb\nc\n", "a\nb\nc\nd", "", None])

    assert collect_column(drop_repeated_lines(docs), "text") == [
        "a\nb\nc",
        "d",
        "",
        None,
    ]
