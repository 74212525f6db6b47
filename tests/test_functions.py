"""Tests for column expressions using synthetic hand-calculated cases and malformed inputs."""

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbwatch.functions import geo, labels, numeric, text, times
from tests.support import make_df

X = "x"


def evaluate(spark, values, data_type, *expressions):
    """Evaluate the expressions for each value of column x, preserving input order."""
    source_df = make_df(spark, list(enumerate(values)), f"position int, x {data_type}")
    results = source_df.orderBy("position").select(*expressions).collect()
    return [tuple(row) if len(row) > 1 else row[0] for row in results]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_timestamp_parsing_is_strict_and_defaults_to_utc(spark, spark_conf, ansi):
    spark_conf({"spark.sql.ansi.enabled": ansi})
    noon = (
        int(datetime.datetime(2024, 2, 29, 12, tzinfo=datetime.UTC).timestamp()) * 10**6
    )
    valid = {
        "2024-02-29 12:00:00+00": noon,
        "2024-02-29T12:00:00Z": noon,
        "2024-02-29 12:00:00": noon,
        "2024-02-29 17:30:00+05:30": noon,
        "2024-02-29 09:00:00-03": noon,
        "2024-02-29 12:00:00.5": noon + 500_000,
        "2024-02-29 12:00:00.1234569999+00": noon + 123_456,
    }
    invalid = [
        "2025-02-29 12:00:00+00",
        "2024-02-29 24:00:00",
        "2024-02-29 12:00:60",
        "0000-01-01 00:00:00",
        "2024-02-29 12:00:00+0530",
        "2024-02-29 12:00:00\n",
        " 2024-02-29 12:00:00",
        "2024-02-29",
        "19/12/2024 18:40",
        "now",
        "",
        None,
    ]

    micros = F.unix_micros(times.parse_timestamp(F.col(X)))
    actual = evaluate(spark, [*valid, *invalid], "string", micros)

    assert actual == [*valid.values(), *[None] * len(invalid)]


@pytest.mark.parametrize(
    ("zone", "written", "expected"),
    [
        ("UTC", "2023-11-24 22:46:46+00", (22, "Friday", 4, 47, 11, "2023-11-24")),
        ("UTC", "2024-12-30 00:00:00+00", (0, "Monday", 0, 1, 12, "2024-12-30")),
        ("UTC", "1969-12-31 23:59:59.5", (23, "Wednesday", 2, 1, 12, "1969-12-31")),
        ("+05:30", "2023-11-30 18:45:00+00", (0, "Friday", 4, 48, 12, "2023-12-01")),
        (
            "Europe/Paris",
            "2024-07-07 21:59:00+00",
            (23, "Sunday", 6, 27, 7, "2024-07-07"),
        ),
        ("UTC", "not recorded", (None, None, None, 0, None, None)),
    ],
)
def test_calendar_parts_use_given_time_zone(spark, zone, written, expected):
    parts = times.calendar_parts(times.parse_timestamp(F.col(X)), zone)
    parts["date"] = parts["date"].cast("string")

    assert evaluate(spark, [written], "string", *parts.values()) == [expected]


def test_parses_labels_and_derives_primary_label_and_severity(spark):
    fallback = ([], "UNKNOWN", 1.0)
    cases = {
        '["WRONG PARKING"]': (["WRONG PARKING"], "WRONG PARKING", 1.2),
        '["DOUBLE PARKING","PARKING AT CORNER"]': (
            ["DOUBLE PARKING", "PARKING AT CORNER"],
            "DOUBLE PARKING",
            3.3,
        ),
        '[" footpath parking\\t", "X"]': (
            [" footpath parking\t", "X"],
            " footpath parking\t",
            2.5,
        ),
        '["parking at corner "]': (["parking at corner "], "parking at corner ", 1.8),
        "['A, \"B\"', -104]": (['A, "B"', "-104"], 'A, "B"', 2.0),
        ' [ "CAF\\u00c9 \\"B\\"" ]\n': (['CAFÉ "B"'], 'CAFÉ "B"', 1.0),
        "'DOUBLE PARKING'": (["DOUBLE PARKING"], "DOUBLE PARKING", 1.5),
        "104": (["104"], "104", 1.0),
        '[""]': ([""], "", 1.0),
    }
    malformed = [
        "[]",
        "NO PARKING",
        '["A',
        '["A" "B"]',
        '["A",]',
        '["A"] x',
        "[1.5]",
        "[null]",
    ]
    cases |= dict.fromkeys(
        [*malformed, '[["A"]]', '"A","B"', '["\\q"]', "", None], fallback
    )

    parsed = labels.parse_labels(F.col(X))
    expressions = parsed, labels.primary_label(parsed), labels.severity_score(parsed)

    assert evaluate(spark, list(cases), "string", *expressions) == list(cases.values())


def test_long_label_list_is_not_truncated(spark):
    raw = "[" + ",".join(['"a\\"' + "b" * 50 + '"'] * 20_000) + "]"

    assert evaluate(spark, [raw], "string", F.size(labels.parse_labels(F.col(X)))) == [
        20_000
    ]


@pytest.mark.parametrize("places", [1, 2, 3])
def test_rounding_matches_numpy_on_ties(spark, places):
    values = np.arange(-2000, 2000) * 5 / 10 ** (places + 1)

    actual = evaluate(
        spark, values.tolist(), "double", numeric.round_half_even(F.col(X), places)
    )

    assert actual == np.round(values, places).tolist()
    assert "-0.0" not in map(str, actual)


def test_band_upper_bounds_are_inclusive(spark):
    banded = numeric.band(F.col(X), (0, 50, 100), ("low", "high"))

    actual = evaluate(spark, [0, 1, 50, 51, 100, 101, None], "int", banded)

    assert actual == [None, "low", "low", "high", "high", None, None]


def test_required_officers_rounds_up_caps_and_propagates_null(spark):
    officers = numeric.required_officers(F.col(X), 20, most=6)

    assert evaluate(spark, [0, 1, 20, 21, 500, None], "int", officers) == [
        0,
        1,
        1,
        2,
        6,
        None,
    ]


def test_stable_sum_is_exact_regardless_of_partitioning(spark):
    values = np.round(np.random.default_rng(1).uniform(66, 67, 5000), 7).tolist()
    source_df = make_df(spark, [(value,) for value in values], "x double")
    total = sum(map(F.sum, numeric.split_for_stable_sum(F.col(X))))

    assert {source_df.repartition(n).agg(total).first()[0] for n in (1, 3, 7)} == {
        math.fsum(values)
    }


def test_format_decimal_rounds_half_to_even(spark):
    formatted = text.format_decimal(F.col(X), 0), text.format_decimal(F.col(X), 1)

    actual = evaluate(spark, [62.5, 63.5, 0.25, -0.01], "double", *formatted)

    assert actual == [("62", "62.5"), ("64", "63.5"), ("0", "0.2"), ("0", "0.0")]


def test_geo_key_trims_trailing_zeros(spark):
    key = geo.geo_key(F.col(X), F.lit(100.0))

    actual = evaluate(spark, [-16.03, -0.00004, 0.0005, 12.34567, -0.5], "double", key)

    assert actual == [
        "-16.03_100.0",
        "0.0_100.0",
        "0.0005_100.0",
        "12.3457_100.0",
        "-0.5_100.0",
    ]


def test_parse_geo_key_returns_null_for_malformed_keys(spark):
    keys = ["-17.250_66.0", "-17,25_66,0", "-17.25_66.0_old", "17_66", "1.0_2.0\n"]

    actual = evaluate(spark, keys, "string", *geo.parse_geo_key(F.col(X)).values())

    assert actual == [(-17.25, 66.0), *[(None, None)] * 4]
