"""Column functions on hand-built edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starweave.functions import (
    blank_to_null,
    business_day_flag,
    compose_key,
    decode,
    is_blank,
    non_blank_key,
    norm_key,
    parse_int,
    plausible,
    retention_start,
    suffix,
)


def test_norm_key_keeps_leading_spaces_and_null(spark):
    df = spark.createDataFrame([(" ab  ",), (None,), ("k1",)], "x string")
    got = [r[0] for r in df.select(norm_key("x")).collect()]
    assert got == [" AB", None, "K1"]


def test_blanks(spark):
    df = spark.createDataFrame([("",), ("   ",), (None,), (" a",)], "x string")
    rows = df.select(is_blank("x").alias("b"), blank_to_null("x").alias("n"), non_blank_key("x").alias("k")).collect()
    assert [r.b for r in rows] == [True, True, True, False]
    assert [r.n for r in rows] == [None, None, None, " a"]
    assert [r.k for r in rows] == [None, None, None, " A"]


def test_compose_key_is_null_when_any_part_is_null(spark):
    df = spark.createDataFrame([("P1", "7"), ("P1", None)], "a string, b string")
    assert [r[0] for r in df.select(compose_key("a", "b", sep=".")).collect()] == ["P1.7", None]


def test_parse_int(spark):
    df = spark.createDataFrame([(" 12 ",), ("",), ("x1",), ("+5",), ("1.5",), ("99999999999",), (None,)], "x string")
    assert [r[0] for r in df.select(parse_int("x")).collect()] == [12, None, None, 5, None, None, None]


def test_plausible_bounds_inclusive(spark):
    rows = [(dt.datetime(1984, 12, 31, 23, 59, 59),), (dt.datetime(1985, 1, 1),), (dt.datetime(2027, 1, 1),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = [r[0] for r in df.select(plausible("t", "1985-01-01 00:00:00", "2026-12-31 23:59:59")).collect()]
    assert got == [None, dt.datetime(1985, 1, 1), None]


def test_decode_default_takes_null(spark):
    df = spark.createDataFrame([("A",), ("Z",), (None,)], "c string")
    assert [r[0] for r in df.select(decode("c", {"A": "Active"}, "Unknown")).collect()] == ["Active", "Unknown", "Unknown"]


def test_suffix_shorter_text_is_whole(spark):
    df = spark.createDataFrame([("1234567",), ("abc",)], "c string")
    assert [r[0] for r in df.select(suffix("c", 5)).collect()] == ["34567", "abc"]


def test_retention_start_and_not_in_drops_null(spark):
    assert retention_start(2026) == "2019-01-01"
    df = spark.createDataFrame([("A",), ("B",), (None,)], "c string")
    assert [r[0] for r in df.filter(~F.col("c").isin(["A"])).collect()] == ["B"]


def test_business_day_flag(spark):
    df = spark.createDataFrame([("N", 2), ("N", 1), ("Y", 3), ("N", 7)], "h string, d int")
    assert [r[0] for r in df.select(business_day_flag("h", "d")).collect()] == ["Y", "N", "N", "N"]


def test_cluster_conf_sizes_shuffles():
    from starweave.session import cluster_conf, shuffle_partitions_for

    assert shuffle_partitions_for(10) == 200
    assert shuffle_partitions_for(100 * 1024**4) == 409600
    conf = cluster_conf(1024**3, "/shared/ck")
    assert conf["spark.checkpoint.dir"] == "/shared/ck" and conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
