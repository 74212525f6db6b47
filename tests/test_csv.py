"""Tests for raw CSV ingestion and CSV table output. Malformed files are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kerbwatch import schemas
from kerbwatch.errors import MissingInputError
from kerbwatch.plans import exports
from kerbwatch.plans.run import Table
from kerbwatch.queries import loading, streams
from kerbwatch.sources import csv_records, csv_tables
from kerbwatch.sources.csv_exports import read_exports
from kerbwatch.sources.tables import TableStore
from tests import brute_force
from tests.support import (
    EXPORT_HEADER,
    assert_same_table,
    make_clean_df,
    make_export_line,
    rows,
    ticket,
)


def write_landing_files(folder, contents: dict[str, str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, content in contents.items():
        (folder / name).write_bytes(content.encode("latin-1"))
    return str(folder)


@pytest.fixture(params=["as small files", "as large files"])
def either_size(request, monkeypatch):
    if request.param == "as large files":
        monkeypatch.setattr(csv_records, "LARGEST_WHOLE_FILE", 0)
        monkeypatch.setattr(csv_records, "RECORDS_PER_CHUNK", 2)


@pytest.fixture(scope="module")
def received(duck):
    """Parse each sample export with the standard library, keyed by file ID."""
    contents = duck.sql("SELECT file_id, content FROM export_files").fetchall()
    return {file_id: brute_force.read_export(content) for file_id, content in contents}


def test_ingested_exports_match_stdlib_parser(spark, data_dir, received):
    expected = [
        (file_id, *record.values())
        for file_id, parsed in received.items()
        for record in (parsed[0] if parsed else [])
    ]

    assert Counter(rows(loading.ingest_csv_exports(spark, data_dir))) == Counter(
        expected
    )


def test_ledger_records_status_and_row_counts_for_every_export(
    spark, data_dir, received
):
    expected = []
    for file_id, parsed in sorted(received.items()):
        records, malformed = parsed or ([], 0)
        approved = sum(record["validation_status"] == "approved" for record in records)
        expected.append(
            (file_id, parsed is not None, len(records), malformed, approved)
        )

    ledger = loading.clean_csv_exports(spark, data_dir)

    assert rows(ledger, *ledger.columns[:5]) == expected


def test_streaming_totals_match_batch_totals(spark, data_dir, received):
    records = [
        record | {"id": str(file_id)}
        for file_id, parsed in received.items()
        for record in (parsed[0] if parsed else [])
    ]
    totals = F.count("*"), F.count_if("unactioned_violation"), F.countDistinct("id")
    expected = make_clean_df(spark, records).groupBy("date").agg(*totals)

    assert rows(streams.stream_csv_exports(spark, data_dir)) == rows(expected)


@pytest.mark.usefixtures("either_size")
def test_parsing_preserves_field_text(spark, tmp_path):
    cases = [
        ('"1, Café ""B""\r\n\r\nrear"', '1, Café "B"\r\n\r\nrear'),
        ('"ends in \\"', "ends in \\"),
        ('a 5" kerb', 'a 5" kerb'),
        ("  spaced  ", "  spaced  "),
        ('"N/A"', None),
        ('""', None),
        ("none", "none"),
        ("next\x85line", "next\x85line"),
        ('"' + 'long ""\n' * 30_000 + '"', 'long "\n' * 30_000),
    ]
    body = [make_export_line(str(n), raw) for n, (raw, _) in enumerate(cases)]
    folder = write_landing_files(
        tmp_path, {"a b%.csv": "\r\n".join(["", "", "", EXPORT_HEADER, "", *body])}
    )

    actual = rows(read_exports(spark, folder).records, "id", "location")

    assert [location for _, location in actual] == [expected for _, expected in cases]


def test_non_decimal_numbers_parse_as_null(spark, tmp_path):
    raw_values = ["-17.5", '"12"', "17.5 S", '"-17,5"', "NaN", "Infinity", "1d", "0x10"]
    body = [
        make_export_line(str(n), latitude=latitude)
        for n, latitude in enumerate(raw_values)
    ]

    folder = write_landing_files(tmp_path, {"a.csv": "\n".join([EXPORT_HEADER, *body])})
    records = read_exports(spark, folder).records

    assert [value for _, value in rows(records, "id", "latitude")] == [
        -17.5,
        12.0,
        *[None] * 6,
    ]


@pytest.mark.usefixtures("either_size")
def test_bad_records_and_files_are_quarantined_idempotently(spark, tmp_path):
    lines = [
        EXPORT_HEADER,
        make_export_line("ok"),
        make_export_line("long") + ",x",
        "short",
        make_export_line("cut", '"14, Old'),
    ]
    folder = write_landing_files(
        tmp_path / "in",
        {
            "export_1.csv": "\n".join(lines),
            "export_2.csv": "\n".join(lines).replace("longitude", "Longitude"),
            "export_3.csv": "",
            "export_4.csv": "\r\n\n",
            "export_5.csv": EXPORT_HEADER + "\n",
        },
    )
    store = TableStore(spark, tmp_path / "out")

    for _ in range(2):
        ledger = exports.clean_exports(folder, store)

    quarantine = store.read(exports.QUARANTINE_TABLE)
    assert rows(quarantine, "file_id", "record_no", "reason", "record") == [
        (1, 3, "12 fields, but the header has 11", lines[2]),
        (1, 4, "1 fields, but the header has 11", lines[3]),
        (1, 5, "file ends inside quotes", lines[4]),
        (2, None, "missing columns: longitude", None),
        (3, None, "empty file", None),
        (4, None, "empty file", None),
    ]
    assert rows(
        ledger, "file_id", "accepted", "raw_rows", "malformed_rows", "unactioned_rows"
    ) == [
        (1, True, 1, 3, 1),
        *[(file_id, False, 0, 0, 0) for file_id in (2, 3, 4)],
        (5, True, 0, 0, 0),
    ]
    assert rows(store.read(Table.CLEAN), "file_id", "id") == [(1, "ok")]


@pytest.mark.usefixtures("either_size")
def test_records_are_preserved_across_input_splits(spark, spark_conf, tmp_path):
    rng = random.Random(1)
    fragments = ["\n", "\r\n", '""', ",", "lane ", '"",""\n', "x" * 300 + "\n"]
    locations = [
        rng.choice(
            ['5" kerb', "plain", '"' + "".join(rng.choices(fragments, k=9)) + '"']
        )
        for _ in range(200)
    ]
    content = "\n".join(
        [
            EXPORT_HEADER,
            *(make_export_line(str(n), text) for n, text in enumerate(locations)),
        ]
    )
    expected, _ = brute_force.read_export(content.encode("latin-1"))
    spark_conf(
        {
            "spark.sql.files.maxPartitionBytes": "450",
            "spark.sql.files.openCostInBytes": "1",
        }
    )

    actual = read_exports(spark, write_landing_files(tmp_path, {"one.csv": content}))

    assert len(expected) == 200
    assert rows(actual.records, "id", "location") == sorted(
        (r["id"], r["location"]) for r in expected
    )


@pytest.mark.usefixtures("either_size")
def test_file_truncated_at_any_byte_matches_stdlib_parser(spark, tmp_path):
    body = [
        make_export_line("a", '"é ""B"",\r\n\r\nrear"'),
        "",
        make_export_line("b", '""'),
        "",
    ]
    content = "\r\n".join([EXPORT_HEADER, *body])
    lengths = range(len(content) + 1)
    expected = []
    for length in lengths:
        parsed = brute_force.read_export(content[:length].encode("latin-1"))
        records, malformed = parsed or ([], 0)
        expected.append((length, parsed is not None, len(records), malformed))
    folder = write_landing_files(
        tmp_path / "in", {f"export_{n}.csv": content[:n] for n in lengths}
    )

    ledger = exports.clean_exports(folder, TableStore(spark, tmp_path / "out"))

    assert rows(ledger, "file_id", "accepted", "raw_rows", "malformed_rows") == expected


def test_readers_raise_on_missing_directory(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nowhere"):
        read_exports(spark, str(tmp_path / "nowhere"))
    with pytest.raises(MissingInputError, match="nowhere"):
        csv_tables.read_csv(spark, str(tmp_path / "nowhere"), schemas.CLEAN_VIOLATIONS)


def test_clean_table_csv_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\0",
        "#",
        "é",
        "🚗",
        "NULL",
        "\ufeff",
    ]
    texts = [
        *fragments,
        *("".join(rng.choices(fragments, k=5)) for _ in range(600)),
        "x" * 2_000_000,
    ]
    tickets = [
        ticket(
            id=text, location=text, latitude=rng.random() / 1e5, center_count=float(n)
        )
        for n, text in enumerate(texts)
    ]
    tickets += [
        ticket(
            id=None, created_datetime="2025-01-06 12:00:00.000001", violation_type="[]"
        ),
        ticket(
            created_datetime="0001-01-01 00:00:00", closed_date="9999-12-31 23:59:59"
        ),
        ticket(longitude=float("-inf"), violation_type='["a\\"b", "", "c,\\n\\\\"]'),
    ]
    clean_df = make_clean_df(spark, tickets)

    for _ in range(2):
        csv_tables.write_csv(clean_df, str(tmp_path / "csv"))

    actual = csv_tables.read_csv(spark, str(tmp_path / "csv"), schemas.CLEAN_VIOLATIONS)
    assert_same_table(actual, clean_df.toArrow())
    assert actual.exceptAll(clean_df).isEmpty()


def test_large_partition_is_written_as_multiple_files(spark, tmp_path):
    source_df = spark.range(250_000, numPartitions=1).withColumn(
        "text", F.lit("two\nlines")
    )

    csv_tables.write_csv(source_df, str(tmp_path))

    actual = csv_tables.read_csv(spark, str(tmp_path), source_df.schema)
    rows_per_file = actual.groupBy(F.input_file_name()).count()
    assert rows(rows_per_file, "count") == [(50_000,), (100_000,), (100_000,)]
    assert_same_table(actual, source_df.toArrow())


@pytest.mark.usefixtures("either_size")
def test_bom_is_kept_in_first_column_name_and_overflow_parses_as_null(spark, tmp_path):
    bom = "\xef\xbb\xbf"
    record = make_export_line("T1")
    contents = {
        "export_1.csv": f"{bom}{EXPORT_HEADER}\n{record}\n\n{record}\n",
        "export_2.csv": f"{bom}{EXPORT_HEADER.removeprefix('id,')}\r\n{record[3:]}",
        "export_3.csv": f"{EXPORT_HEADER}\n{make_export_line('T3', latitude='1e999')}\n",
    }

    actual = read_exports(spark, write_landing_files(tmp_path, contents))

    expected = [(1, None, -17.5), (1, None, -17.5), (3, "T3", None)]
    assert rows(actual.records, "file_id", "id", "latitude") == expected
    assert rows(actual.quarantine, "file_id", "reason") == [
        (2, "missing columns: latitude")
    ]
