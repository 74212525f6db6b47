"""Pseudonymise PII and secrets with keyed, format-preserving surrogates of the same kind.

A surrogate is derived only from the secret key and the entity, so every task generates the same
value and all mentions of an entity are replaced consistently. Spark then checks the surrogates
across the corpus for collisions with each other and with real values. Colliding surrogates are
regenerated, and only these few retries need to be joined back to the texts.
"""

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.llm import batches, corpus, entities
from kerbwatch.partitioning import broadcast_if_small
from kerbwatch.sources.scratch import Materializer, materialize

_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32(), "kind": pa.string()}
_MENTIONS_TYPE = pa.list_(pa.struct({**_SPAN_FIELDS, "identity": pa.string()}))
_REWRITTEN_TYPE = pa.struct(
    {"text": pa.string(), "replaced": pa.list_(pa.struct(_SPAN_FIELDS))}
)
_ENTITY_KEYS = ["kind", "identity"]


def replace_with_surrogates(
    docs: DataFrame, secret_key: bytes | None = None
) -> DataFrame:
    """Replace the names, contact details, account numbers and credentials in each ``text``.

    Entities map one-to-one to surrogates across the corpus. Except for given names, no surrogate
    equals a value detected in the corpus. Given names keep their script and typical gender; all
    other values keep their script, length, separators and check digits.
    Adds ``replaced``, the entity kinds and spans in the original text, and ``n_replaced``.

    Null and empty texts are unchanged. If two entities generate the same surrogate, the one that
    sorts first keeps it. Ids may be null or duplicated. Other columns are preserved unless they
    share a name with an output column.

    :param secret_key: makes surrogates reproducible across runs. Defaults to a digest of all the
        texts, which cannot be computed without the full original corpus.
    """
    secret_key = secret_key or _corpus_digest(docs)
    with corpus.workspace(docs.sparkSession) as store:
        detect_udf = batches.chunked_arrow_udf(
            lambda texts: pa.array(_iter_mentions(texts), _MENTIONS_TYPE),
            _MENTIONS_TYPE,
        )
        detected = docs.select(
            corpus.document_key(), detect_udf("text").alias("mentions")
        )
        mentions = store(detected.select("key", F.inline("mentions")), "mentions")
        retries = (
            mentions.join(
                _resolve_surrogate_collisions(mentions, secret_key, store), _ENTITY_KEYS
            )
            .groupBy("key")
            .agg(F.collect_set(F.struct("start", "draw")).alias("draws"))
        )
        retries = broadcast_if_small(materialize(retries, "redrawn-surrogates"))

    def rewrite_texts(texts: pa.Array, attempts: pa.Array) -> pa.Array:
        rows = [
            (
                _replace_mentions(
                    texts[i].as_py(),
                    doc_mentions,
                    attempts[i].as_py() or [],
                    secret_key,
                )
                if doc_mentions
                else (None, [])
            )
            for i, doc_mentions in enumerate(_iter_mentions(texts))
        ]
        return pa.array(rows, _REWRITTEN_TYPE)

    def build_result_columns(result: Column) -> dict[str, Column]:
        count = F.size(result.replaced).cast("long")
        return {
            "text": F.coalesce(result.text, "text"),
            "replaced": result.replaced,
            "n_replaced": count,
        }

    attempts_col = corpus.unused_column_name(docs, "draws")
    joined = corpus.join_findings(
        docs, retries, lambda finding: {attempts_col: finding.draws}
    )
    rewritten = batches.chunked_arrow_udf(rewrite_texts, _REWRITTEN_TYPE)(
        "text", attempts_col
    )
    return corpus.with_result_columns(joined, rewritten, build_result_columns).drop(
        attempts_col
    )


def _corpus_digest(docs: DataFrame) -> bytes:
    sums = [
        F.sum(F.xxhash64(F.lit(seed), "text").cast("decimal(38)")) for seed in range(3)
    ]
    return hashlib.sha256(repr(tuple(docs.agg(*sums).first())).encode()).digest()


def _iter_mentions(texts: pa.Array) -> Iterator[list[entities.Mention]]:
    """Yield each text's mentions, using vectorised regex prefilters to select patterns to run."""
    filled = texts.fill_null("")
    prefilters = [
        *(kind.hint for kind in entities.ENTITY_KINDS.values()),
        entities.PERSON_HINT,
    ]
    matches = np.column_stack(
        [pc.match_substring_regex(filled, pattern) for pattern in prefilters]
    )
    for text, (*kind_mask, has_person_hint) in zip(
        filled, matches.tolist(), strict=True
    ):
        candidate_kinds = list(compress(entities.ENTITY_KINDS, kind_mask))
        yield (
            entities.find_mentions(text.as_py(), candidate_kinds, has_person_hint)
            if candidate_kinds or has_person_hint
            else []
        )


def _resolve_surrogate_collisions(
    mentions: DataFrame, secret_key: bytes, store: Materializer
) -> DataFrame:
    """Return entities whose first surrogate collided, with the successful attempt as ``draw``."""

    def generate_candidates(
        identities: pa.Array, kinds: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        rows = zip(
            kinds.to_pylist(), identities.to_pylist(), attempts.to_pylist(), strict=True
        )
        return pa.array(
            [entities.generate_surrogate(secret_key, *row) for row in rows], pa.string()
        )

    surrogate = batches.chunked_arrow_udf(generate_candidates, pa.string())(
        "identity", "kind", "draw"
    )
    distinct = (
        mentions.filter(F.col("kind") != entities.GIVEN_NAME)
        .select(*_ENTITY_KEYS)
        .distinct()
    )
    pending = store(distinct, "entities")
    reserved = pending.toDF("kind", "surrogate")
    assignments = []
    while not assignments or not pending.isEmpty():
        attempt = len(assignments)
        accepted = (
            pending.withColumn("draw", F.lit(attempt))
            .withColumn("surrogate", surrogate)
            .join(reserved, ["kind", "surrogate"], "left_anti")
            .groupBy("kind", "surrogate", "draw")
            .agg(F.min("identity").alias("identity"))
        )
        assignments.append(store(accepted, f"settled-{attempt}"))
        reserved = reserved.union(assignments[-1].select("kind", "surrogate"))
        pending = store(
            pending.join(assignments[-1], _ENTITY_KEYS, "left_anti"),
            f"pending-{attempt}",
        )
    return (
        reduce(DataFrame.union, assignments).filter(F.col("draw") > 0).drop("surrogate")
    )


def _replace_mentions(
    text: str, mentions: list[entities.Mention], attempts: list[dict], secret_key: bytes
) -> tuple[str, list[tuple]]:
    attempt_by_start = {entry["start"]: entry["draw"] for entry in attempts}
    parts, prev_end = [], 0
    for start, end, kind, identity in mentions:
        replacement = entities.generate_surrogate(
            secret_key, kind, identity, attempt_by_start.get(start, 0)
        )
        parts += [
            text[prev_end:start],
            entities.apply_original_format(text[start:end], identity, replacement),
        ]
        prev_end = end
    return "".join([*parts, text[prev_end:]]), [mention[:3] for mention in mentions]
