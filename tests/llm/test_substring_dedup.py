"""Test passage deduplication against known results and brute force. All texts are synthetic."""

import random
import re
from itertools import accumulate, groupby

import pytest

from kerbwatch.llm.substring_dedup import UNIT_PATTERNS, remove_repeated_passages
from tests.llm.support import (
    collect_column,
    documents,
    collect_sorted,
    random_words,
    without,
)


def random_sentences(rng: random.Random, count: int) -> list[str]:
    return [" ".join(random_words(rng, rng.randint(1, 12))) + "." for _ in range(count)]


def brute_force_duplicate_spans(
    texts: list[str], unit: str, min_words: int
) -> list[list[tuple[int, int]]]:
    """Find each text's duplicate spans with a sequential scan that tracks every unit seen."""
    seen, spans = set(), []
    for text in texts:
        units = [
            match
            for match in re.findall(UNIT_PATTERNS[unit].replace(r"\z", r"\Z"), text)
            if match
        ]
        offsets = [0, *accumulate(map(len, units))]
        unit_words = [
            tuple(re.findall(r"[^\W_]+", unit_text.lower())) for unit_text in units
        ]
        duplicate_flags = []
        for words in unit_words:
            duplicate_flags.append(words in seen)
            seen.add(words)
        groups = groupby(range(len(units)), duplicate_flags.__getitem__)
        runs = [list(run) for is_duplicate, run in groups if is_duplicate]
        long_runs = [
            run for run in runs if sum(len(unit_words[i]) for i in run) >= min_words
        ]
        spans.append([(offsets[run[0]], offsets[run[-1] + 1]) for run in long_runs])
    return spans


@pytest.mark.parametrize(
    ("unit", "min_words"), [("paragraph", 1), ("line", 8), ("clause", 15)]
)
def test_spans_and_texts_match_brute_force(spark, unit, min_words):
    rng = random.Random(1)
    sentences = random_sentences(rng, 40)
    separators = [" ", " ", ", ", "\n", "\n", "\n\n", " 🙂\r\n"]
    texts = [
        "".join(
            rng.choice(sentences) + rng.choice(separators)
            for _ in range(rng.randrange(12))
        )
        for _ in range(80)
    ]
    expected = brute_force_duplicate_spans(texts, unit, min_words)

    actual = collect_sorted(
        remove_repeated_passages(documents(spark, texts), unit, min_words)
    )

    assert any(expected)
    assert [list(map(tuple, row.removed)) for row in actual] == expected
    assert [row.text for row in actual] == list(map(without, texts, expected))
    assert [row.n_removed_chars + len(row.text) for row in actual] == list(
        map(len, texts)
    )


def test_line_matching_ignores_case_whitespace_and_punctuation(spark):
    texts = [
        "Öl im Motor\nonly here",
        "🙂 first\nöl  im motor!\nlast",
        "twice\ntwice\n",
    ]

    actual = collect_sorted(
        remove_repeated_passages(documents(spark, texts), "line", min_words=1)
    )

    assert [row.text for row in actual] == [texts[0], "🙂 first\nlast", "twice\n"]
    assert [list(map(tuple, row.removed)) for row in actual] == [
        [],
        [(8, 22)],
        [(6, 12)],
    ]


def test_removes_inline_duplicate_passage_but_keeps_short_phrases_and_lists(spark):
    rng = random.Random(2)
    passage = [" ".join(random_words(rng, 11)) + "." for _ in range(5)]
    items = random_words(rng, 60)
    texts = [
        f"The first holder says {' '.join(passage)} And then it goes on.",
        f"Another one quotes {' '.join(passage)} Then it ends differently.",
        f"Just one shared sentence follows. {passage[2]} It is too short to go.",
        ", ".join(items),
        ", ".join(reversed(items)),
    ]

    actual = collect_column(remove_repeated_passages(documents(spark, texts)), "text")

    assert actual[1] == f"Another one quotes {passage[0]} Then it ends differently."
    assert actual[:1] + actual[2:] == texts[:1] + texts[2:]


def test_rejects_unknown_unit(spark):
    with pytest.raises(ValueError, match="paragraph"):
        remove_repeated_passages(documents(spark, []), unit="page")
