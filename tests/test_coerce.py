import datetime as dt

from pyspark.sql import functions as F

from peerlens.functions import coerce as K


def test_number_rule(spark):
    values = ["1", " 1", "1.9", "-3", "1e3", "NaN", "inf", "x", "", None, "2.0", ".5", "\t7\n", "1,5", "0x10"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(K.parse_number("s")).collect()]
    assert got == [1.0, 1.0, 1.9, -3.0, 1000.0, None, None, None, None, None, 2.0, 0.5, 7.0, None, None]


def test_truncate_toward_zero(spark):
    df = spark.createDataFrame([(1.9,), (-1.9,), (None,), (1e12,)], "x double")
    got = [r[0] for r in df.select(K.truncate_int(F.col("x"))).collect()]
    assert got == [1, -1, 0, 0]


def test_login_time_rule(spark):
    values = ["2024-06-10", "2024-06-10 11:24:30", "2024-06-10T11:24:30", " 2024-06-10 11:24:30.5 ",
              "2023-02-30", "0000-00-00 00:00:00", "never", "", None, "2024-06-10 11:24", "2024-06-10 11:24:30+02:00"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(K.parse_login_time("s")).collect()]
    assert got[:4] == [dt.datetime(2024, 6, 10), dt.datetime(2024, 6, 10, 11, 24, 30),
                       dt.datetime(2024, 6, 10, 11, 24, 30), dt.datetime(2024, 6, 10, 11, 24, 30, 500000)]
    assert got[4:] == [None] * 7


def test_days_since_floors_and_buckets(spark):
    rows = [("2024-06-10 11:24:31",), ("2024-06-10 11:24:30",), ("2024-05-11 11:24:30",), ("2024-05-11 11:24:31",),
            ("2023-06-11 11:24:30",), ("2023-06-10 11:24:30",)]
    df = spark.createDataFrame(rows, "s string").select(K.days_since(K.parse_login_time("s")).alias("d"))
    df = df.select("d", K.recency_bucket(F.col("d")).alias("b"))
    assert [tuple(r) for r in df.collect()] == [(-1, None), (0, 0), (30, 1), (29, 0), (365, 4), (366, 4)]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.25,), (0.35,), (123.45,), (-0.04,), (2.5,)], "x double")
    got = [r[0] for r in df.select(K.round_half_even(F.col("x"), 1)).collect()]
    assert got == [0.2, 0.4, 123.4, 0.0, 2.5]
    assert str(got[3]) == "0.0"
