"""Test table and JSON document storage, including behavior after failed writes."""

import json
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbwatch.concurrency import run_concurrently
from kerbwatch.errors import ConfigurationError, MissingInputError
from kerbwatch.sources import files
from kerbwatch.sources.documents import Section, count_entries, write_document
from kerbwatch.sources.keyed import KeyedTable
from kerbwatch.sources.scratch import (
    get_checkpoint_folder,
    materialize,
    release,
    releasing_tables,
    short_lived_tables,
)
from kerbwatch.sources.tables import TableStore
from tests.support import rows, make_df

KEY_VALUE_SCHEMA = "key string, value int"


def make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    """Return a SparkSession stub, since tests cannot start a session on a cluster."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_materialize_writes_to_session_checkpoint_folder(spark):
    materialized_df = materialize(spark.range(3), "numbers")

    folder = get_checkpoint_folder(spark).removeprefix("file:")
    assert all(folder in path for path in materialized_df.inputFiles())
    assert materialized_df.count() == 3


def test_cleanup_deletes_temp_tables_but_not_unmanaged_folders(spark, tmp_path):
    with short_lived_tables(spark) as materialize_temp:
        part_file = materialize_temp(spark.range(3), "numbers").inputFiles()[0]
        assert files.exists(spark, part_file)
    files.release_temp_folder(spark, str(tmp_path))

    assert not files.exists(spark, part_file)
    assert tmp_path.exists()


def test_checkpoint_folder_is_required_outside_local_mode():
    cluster_conf = {"spark.checkpoint.dir": "hdfs:///shared"}

    assert (
        get_checkpoint_folder(make_stub_session("yarn", cluster_conf))
        == "hdfs:///shared"
    )
    assert "kerbwatch" in get_checkpoint_folder(make_stub_session("local[2]", {}))
    with pytest.raises(ConfigurationError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_folder(make_stub_session("yarn", {}))


def test_uncommitted_table_is_treated_as_missing(spark, tmp_path, caplog):
    store = TableStore(spark, tmp_path)
    store.write("numbers", spark.range(3))
    (tmp_path / "numbers" / "_SUCCESS").unlink()

    assert store.read_optional("numbers", "going on") is None
    assert "going on" in caplog.text
    with pytest.raises(MissingInputError, match="numbers"):
        store.read("numbers")


def test_write_refuses_to_overwrite_non_table_paths(spark, tmp_path):
    unrelated_file = tmp_path / "letters" / "to_the_council.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep me")

    for name in ("letters", "letters/to_the_council.txt"):
        with pytest.raises(ConfigurationError, match="not replaced"):
            TableStore(spark, tmp_path).write(name, spark.range(3))
    assert unrelated_file.read_text() == "keep me"


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(KEY_VALUE_SCHEMA),
        ["key"],
        compact_after=3,
    )
    assert table.read().isEmpty()
    unchanged_rows = [(None, 0), ("a", 0), ("a", 0)]
    table.replace(
        make_df(spark, [*unchanged_rows, ("b", 0), ("b", 0)], KEY_VALUE_SCHEMA)
    )

    expected = {}
    for changes in ({"b": 1, "c": 1}, {"b": None}, {}, {"c": 4}, {"d": 5}):
        table.upsert(make_df(spark, list(changes.items()), KEY_VALUE_SCHEMA))
        expected |= changes
        assert rows(table.read()) == [*unchanged_rows, *expected.items()]
    assert len(list(tmp_path.glob("*-full"))) == 2


def test_failed_write_leaves_keyed_table_unchanged(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA), ["key"]
    )
    table.replace(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    failing_df = table.read().withColumn(
        "value", F.raise_error("disk full").cast("int")
    )

    for write in (table.replace, table.upsert):
        with pytest.raises(PySparkException, match="disk full"):
            write(failing_df)
        assert rows(table.read()) == [("a", 1)]

    table.upsert(make_df(spark, [("b", 2)], KEY_VALUE_SCHEMA))
    assert rows(table.read()) == [("a", 1), ("b", 2)]


def test_write_document_combines_partitions_into_one_ordered_json_object(
    spark, spark_conf, tmp_path
):
    spark_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "500",
        }
    )
    pairs_df = make_df(spark, [('é "quoted"\n', 2), ("b", None)], KEY_VALUE_SCHEMA)
    sections = {
        "many": Section.listing(spark.range(500).repartition(5), [F.desc("id")]),
        "none": Section.listing(spark.range(9).filter("id > 9"), ["id"]),
        "absent": Section(brackets="{}"),
        "by_key": Section.mapping(pairs_df, ["key"], "key", "value"),
        "one": Section.single(pairs_df.filter("key = 'b'")),
        "given": Section.literal(spark, {"nested": [1]}),
    }
    path = tmp_path / "document.json"
    path.write_text("an earlier and much longer document " * 1000)

    write_document(spark, str(path), sections)

    assert json.loads(path.read_text(encoding="utf-8")) == {
        "many": [{"id": n} for n in reversed(range(500))],
        "none": [],
        "absent": {},
        "by_key": {"b": None, 'é "quoted"\n': 2},
        "one": {"key": "b", "value": None},
        "given": {"nested": [1]},
    }
    counts = dict(rows(count_entries(spark, str(path))))
    assert counts == {
        "many": 500,
        "none": 0,
        "absent": 0,
        "by_key": 2,
        "one": 1,
        "given": 1,
    }


def test_interrupted_write_preserves_existing_document(spark, tmp_path):
    path = str(tmp_path / "document.json")
    files.write_json(spark, path, {"edition": 1})

    def yield_chunk_then_fail():
        yield b'{"edition": '
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        files.concatenate(spark, yield_chunk_then_fail(), path)

    assert files.read_json(spark, path) == {"edition": 1}
    files.write_json(spark, path, {"edition": 22})
    assert files.read_json(spark, path) == {"edition": 22}
    assert not list(tmp_path.glob("*draft*"))


def test_small_deltas_are_compacted_without_rewriting_large_table(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(KEY_VALUE_SCHEMA),
        ["key"],
        compact_after=2,
    )
    table.replace(spark.range(5000).selectExpr("md5(string(id)) AS key", "0 AS value"))

    for changes in ([("a", 1)], [], [("a", 2), ("b", 2)], [("b", 3)]):
        table.upsert(make_df(spark, changes, KEY_VALUE_SCHEMA))

    assert rows(table.read().filter("value > 0")) == [("a", 2), ("b", 3)]
    version_types = [
        name.partition("-")[2] for name in files.list_names(spark, str(tmp_path))
    ]
    assert version_types == [
        "full",
        "changes",
        "changes",
        "folded",
        "changes",
        "folded",
    ]


def test_writer_expires_only_its_own_superseded_versions(spark, tmp_path):
    first_writer = KeyedTable(
        spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA), ["key"]
    )
    first_writer.replace(make_df(spark, [("a", 0)], KEY_VALUE_SCHEMA))
    second_writer = replace(first_writer, retention_seconds=0)

    for value in (1, 2, 3):
        second_writer.replace(make_df(spark, [("a", value)], KEY_VALUE_SCHEMA))

    assert files.list_names(spark, str(tmp_path)) == [
        "0000000001-full",
        "0000000004-full",
    ]
    assert rows(first_writer.read()) == [("a", 3)]


def test_releasing_tables_deletes_only_tables_tracked_in_its_scope(spark, tmp_path):
    outer_scope_df = materialize(spark.range(1), "numbers")
    unmanaged_df = TableStore(spark, tmp_path).write("numbers", spark.range(1))

    with releasing_tables() as tracked_tables:
        released_df, retained_df = run_concurrently(
            spark, [lambda: materialize(spark.range(1), "numbers")] * 2
        )
        tracked_tables.remove(retained_df)
        release(unmanaged_df)

    files_exist = [
        files.exists(spark, df.inputFiles()[0])
        for df in (released_df, retained_df, outer_scope_df, unmanaged_df)
    ]
    assert files_exist == [False, True, True, True]
