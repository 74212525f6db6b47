"""Round-trip and tiktoken parity tests for the tree-based BPE tokenizer. All text is synthetic."""

import hashlib
import random
import struct
import unicodedata

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbwatch.llm import bpe, queries
from tests.llm.support import collect_column, documents, collect_sorted
from tests.support import rows, make_df

FRAGMENTS = [*"aelrstv'''   \n\n\t01.é語🙂 \u0085\u001c ́", "'ll", "the", " thing"]
fragments = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return build_tiktoken_encoding(vocabulary)


def build_tiktoken_encoding(vocabulary: bpe.Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.mark.parametrize("leaf_chars", [1, 7, bpe.LEAF_CHARS])
def test_token_ids_match_tiktoken_and_round_trip(
    spark, vocabulary, library, leaf_chars
):
    rng = random.Random(12)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(300))) for _ in range(150)]
    texts += [
        None,
        "",
        "\0",
        "<|endoftext|>",
        "a" * 5001,
        " " * 3000 + "x",
        "=" * 777,
        "ab" * 2000,
    ]
    texts += ["".join(rng.choices("etaoinshr", k=20_000)), "0123456789" * 400]

    encoded_df = bpe.encode(documents(spark, texts), vocabulary, leaf_chars)
    actual = collect_sorted(bpe.decode(encoded_df, vocabulary))

    assert [row.token_ids for row in actual] == [
        library.encode_ordinary(t or "") for t in texts
    ]
    assert [bytes(row.decoded) for row in actual] == [
        (text or "").encode() for text in texts
    ]


def test_assigned_unicode_character_classes_match_tiktoken(spark, vocabulary, library):
    candidates = map(chr, range(0x34000))
    characters = [
        char for char in candidates if unicodedata.category(char) not in ("Cn", "Cs")
    ]
    texts = [
        "".join(f"{char}'s" for char in characters[start : start + 4096])
        for start in range(0, len(characters), 4096)
    ]

    actual = collect_column(
        bpe.encode(documents(spark, texts), vocabulary), "token_ids"
    )

    assert [
        n for n, text in enumerate(texts) if actual[n] != library.encode_ordinary(text)
    ] == []


@given(left=fragments, right=fragments)
@settings(max_examples=500, deadline=None, database=None)
def test_join_pieces_matches_splitting_concatenated_text(vocabulary, left, right):
    split = regex.compile(vocabulary.pattern).findall

    assert bpe.join_pieces(split(left), split(right), split, 2) == split(left + right)


def test_windows_expand_to_cover_cascading_merges(spark):
    # Build an adversarial vocabulary in which one merge often invalidates a long chain of others.
    rng = random.Random(15)
    byte_tokens = [bytes([value]) for value in range(256)]
    tokens = [b"a", b"b", b"c"]
    while len(tokens) < 200:
        if (
            len(token := rng.choice(tokens) + rng.choice(tokens)) < 12
            and token not in tokens
        ):
            tokens.append(token)
    adversarial_vocab = bpe.Vocabulary(
        {token: rank for rank, token in enumerate(byte_tokens + tokens[3:])}
    )
    texts = ["".join(rng.choices("aabc", k=rng.randrange(150))) for _ in range(2000)]
    texts += [(b"c" + token * 40).decode() for token in tokens] + [
        t.decode() for t in tokens
    ]

    actual = collect_column(
        bpe.encode(documents(spark, texts), adversarial_vocab), "token_ids"
    )

    assert actual == list(
        map(build_tiktoken_encoding(adversarial_vocab).encode_ordinary, texts)
    )


def test_decodes_unknown_ids_to_null_and_partial_characters_to_bytes(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    input_rows = [
        (0, [lead_byte_id]),
        (1, [lead_byte_id, 10**6]),
        (2, [-1]),
        (3, None),
        (4, []),
        (5, [None]),
    ]

    decoded_df = bpe.decode(
        make_df(spark, input_rows, "doc_id long, token_ids array<int>"), vocabulary
    )

    assert collect_column(decoded_df, "decoded") == [
        b"\xc3",
        None,
        None,
        b"",
        b"",
        None,
    ]


def test_round_trip_query_checksums_match_tiktoken(spark, duck, data_dir, library):
    expected = []
    for doc_id, text in duck.sql(
        "SELECT doc_id, coalesce(text, '') FROM documents"
    ).fetchall():
        ids = library.encode_ordinary(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )

    assert rows(queries.token_round_trip(spark, data_dir)) == sorted(expected)


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256"):
        bpe.Vocabulary({b"a": 0})
