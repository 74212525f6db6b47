"""Exact Jaccard similarity self-join of documents on word shingles, using size-banded tiles.

1. Identical shingle sets are deduplicated, keeping a count of their copies.
2. Matching sets have similar sizes and share one of their rarest shingles (the prefix filter of
   Chaudhuri et al., 2006). Candidates are therefore grouped by power-of-two size band and by
   leader: the lowest set id in that band that contains one of their rare shingles.
3. Each candidate group is split into blocks, and each pair of blocks is a tile of bounded size.
4. Tiles are prefiltered using only bitmap signatures. Texts are fetched just for the remaining
   candidates, to compute exact intersections.
5. Each tile emits link counts and a spanning forest rather than pairs. The forests are then merged
   into connected components.

No step introduces false negatives. Shingles and sets are identified by 64-bit digests.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbwatch.llm import batches, corpus, shingles
from kerbwatch.llm.counters import count_slots
from kerbwatch.llm.shingles import Similarity
from kerbwatch.operators.spatial.components import connected_components
from kerbwatch.partitioning import broadcast_if_small, spread
from kerbwatch.sources.scratch import Materializer, materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_SETS = 256

_BLOCK_SHINGLES = 1 << 19
_TILE_KEYS = ("leader", "band", "low", "high")


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Link the documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is tokenised on whitespace, with A-Z lower-cased. A text shorter than ``shingle_words``
    words is treated as a single shingle.

    :return: one row per input row, with only ``doc_id``, ``n_shingles``, ``component_id`` (the
        lowest id in its connected component) and ``n_links`` (the number of other rows it matches).

    Texts that are null or have no words match nothing. Duplicate rows match each other like any
    identical texts. Rows with a null id are matched, but never supply a component's id. Other
    columns are ignored.

    :param block_sets: the average number of sets per block; affects only the tile size.
    """
    components = _similarity_join(
        docs, _build_similarity_rule(shingle_words, threshold), block_sets
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the earliest row of each :func:`jaccard_components` component, unchanged.

    Texts that are null or have no words are retained. Rows with the same id and text are
    deduplicated, using a hash of all columns as the tie-breaker.
    """
    components = _similarity_join(
        docs, _build_similarity_rule(shingle_words, threshold), BLOCK_SETS
    )
    key_col = corpus.unused_column_name(docs, "key")
    rank_col = corpus.unused_column_name(docs, "turn")
    duplicate_keys = (
        components.groupBy(F.col("key").alias(key_col), "earliest")
        .count()
        .where(~F.col("earliest") | (F.col("count") > 1))
    )
    duplicate_keys = materialize(duplicate_keys, "near-duplicates")
    keyed_docs = docs.withColumn(key_col, corpus.document_key())
    retained_docs = keyed_docs.join(
        broadcast_if_small(duplicate_keys.select(key_col)), key_col, "left_anti"
    )
    tied_keys = duplicate_keys.where("earliest").select(key_col)
    if tied_keys.isEmpty():
        return retained_docs.drop(key_col)
    deduplicated_ties = (
        keyed_docs.join(broadcast_if_small(tied_keys), key_col, "left_semi")
        .withColumn(rank_col, F.xxhash64(F.struct("*").cast("string")))
        .withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy("doc_id", "text").orderBy(rank_col)),
        )
        .where(F.col(rank_col) == 1)
    )
    return retained_docs.drop(key_col).union(deduplicated_ties.drop(key_col, rank_col))


def _build_similarity_rule(shingle_words: int, threshold: float) -> Similarity:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("A shingle needs a word, and the threshold must lie in (0, 1]")
    return Similarity(shingle_words, Fraction(threshold).limit_denominator(1_000_000))


def _similarity_join(docs: DataFrame, rule: Similarity, block_sets: int) -> DataFrame:
    texts = docs.select(corpus.document_key(), F.col("doc_id").cast("long"), "text")
    with corpus.workspace(docs.sparkSession) as store:
        sketches = store(_build_sketches(texts, rule), "sketches")
        sets = store(_distinct_sets(sketches), "sets")
        members = store(_assign_candidate_groups(sketches, rule, store), "members")
        tiles = _assign_tiles(members, sets, block_sets, store)
        candidates = _group_by_tile(tiles).applyInArrow(
            lambda tile: shingles.screen_tile(tile, rule), tiles.schema
        )
        candidates_with_text = _join_texts(store(candidates, "screened"), texts, store)
        verified_links = _group_by_tile(candidates_with_text).applyInArrow(
            lambda tile: shingles.verify_tile(tile, rule),
            from_arrow_schema(shingles.LINK_SCHEMA),
        )
        set_components = store(
            _resolve_set_components(sets, store(verified_links, "links"), store),
            "outcomes",
        )
        has_no_shingles = F.col("set_id").isNull()
        result = sketches.join(set_components, "set_id", "left").select(
            "key",
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.when(has_no_shingles, F.col("doc_id"))
            .otherwise(F.col("first.doc_id"))
            .alias("component_id"),
            F.coalesce("links", F.lit(0)).alias("n_links"),
            (has_no_shingles | (F.col("first.key") == F.col("key"))).alias("earliest"),
        )
        return materialize(result, "jaccard-components")


def _build_sketches(texts: DataFrame, rule: Similarity) -> DataFrame:
    """Estimate shingle frequencies with hashed counters, then build each document's sketch."""
    find_slots = partial(shingles.counter_slots, width=rule.words)
    counts = count_slots(texts.select("text"), find_slots, shingles.COUNTER_SLOTS)
    broadcast_levels = texts.sparkSession.sparkContext.broadcast(
        shingles.frequency_levels(counts)
    )

    def sketch_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            shingles.sketch_documents(chunk, broadcast_levels.value, rule)
            for chunk in batches.iter_chunks(record_batches)
        )

    return texts.mapInArrow(sketch_partition, from_arrow_schema(shingles.SKETCH_SCHEMA))


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    """Return each distinct set with its signature, number of ``copies`` and ``first`` document."""
    first_doc = F.min(F.struct(corpus.document_rank(), "key", "doc_id")).alias("first")
    return (
        sketches.where(F.col("set_id").isNotNull())
        .groupBy("set_id", "size")
        .agg(
            F.max("signature").alias("signature"),
            F.count("*").alias("copies"),
            first_doc,
        )
    )


def _size_band(size: Column) -> Column:
    return F.length(F.bin(size)) - 1


def _assign_candidate_groups(
    sketches: DataFrame, rule: Similarity, store: Materializer
) -> DataFrame:
    """Assign sets to candidate groups keyed by ``leader`` and ``band``.

    A pair is compared in the band of its smaller set, so each set is also replicated to the lower
    bands, down to that of its smallest possible match.
    """
    numerator, denominator = rule.threshold.as_integer_ratio()
    own_band = _size_band(F.col("size"))
    lowest_band = _size_band(
        F.expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")
    )
    postings = (
        sketches.withColumn("band", F.explode(F.sequence(lowest_band, own_band)))
        .withColumn("resident", F.col("band") == own_band)
        .select("set_id", "band", "resident", F.explode("prefix").alias("shingle"))
    )
    leader = F.min(F.when(F.col("resident"), F.col("set_id"))).alias("leader")
    shingle_leaders = (
        postings.groupBy("shingle", "band")
        .agg(leader, F.count("*").alias("holders"))
        .where((F.col("holders") > 1) & F.col("leader").isNotNull())
        .drop("holders")
    )
    postings_with_leader = postings.join(
        store(shingle_leaders, "leaders"), ["shingle", "band"]
    )
    return postings_with_leader.select("leader", "band", "set_id").distinct()


def _assign_tiles(
    members: DataFrame, sets: DataFrame, block_sets: int, store: Materializer
) -> DataFrame:
    """Join each member to its sketch and replicate it to every tile that includes its ``block``."""
    block_capacity = F.greatest(F.lit(_BLOCK_SHINGLES) / F.pow(2, "band"), F.lit(1))
    num_blocks = F.ceil(
        F.col("count") / F.least(block_capacity, F.lit(block_sets))
    ).alias("blocks")
    groups = members.groupBy("leader", "band").count().where(F.col("count") > 1)
    set_sketches = sets.select("set_id", "size", "signature", "copies", "first.key")
    return (
        members.join(
            store(groups.select("leader", "band", num_blocks), "groups"),
            ["leader", "band"],
        )
        .join(set_sketches, "set_id")
        .withColumn("block", F.pmod("set_id", "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("blocks", "other")
    )


def _group_by_tile(df: DataFrame) -> GroupedData:
    return spread(df, *_TILE_KEYS).groupBy(*_TILE_KEYS)


def _join_texts(
    candidates: DataFrame, texts: DataFrame, store: Materializer
) -> DataFrame:
    """Add each set's ``text`` and its ``earlier`` (lower-id) leaders in the same band."""
    memberships = F.sort_array(F.collect_set(F.struct("band", "leader"))).alias(
        "places"
    )
    candidate_sets = store(
        candidates.groupBy("set_id", "key").agg(memberships), "needed"
    )
    candidate_texts = texts.join(broadcast_if_small(candidate_sets), "key").select(
        "set_id", "places", "text"
    )

    def is_earlier(membership: Column) -> Column:
        return (membership.band == F.col("band")) & (
            membership.leader < F.col("leader")
        )

    return (
        candidates.join(candidate_texts.dropDuplicates(["set_id"]), "set_id")
        .withColumn("earlier", F.filter("places", is_earlier).leader)
        .drop("places")
    )


def _resolve_set_components(
    sets: DataFrame, links: DataFrame, store: Materializer
) -> DataFrame:
    """For each set, return its component's ``first`` document and the ``links`` count per copy."""
    forest_edges = links.select(
        F.col("set_id").alias("one"), F.col("root").alias("other")
    ).distinct()
    components = connected_components(store(forest_edges, "forests")).withColumnRenamed(
        "node", "set_id"
    )
    link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    labelled_sets = sets.join(
        components.join(link_counts, "set_id"), "set_id", "left"
    ).select(
        "set_id",
        "first",
        F.coalesce("component", "set_id").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    labelled_sets = store(labelled_sets, "labelled")
    first_docs = store(
        labelled_sets.groupBy("component").agg(F.min("first").alias("first")), "firsts"
    )
    return labelled_sets.drop("first").join(first_docs, "component").drop("component")
