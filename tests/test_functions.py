import datetime as dt

from pyspark.sql import functions as F

from starmart.functions import (
    elapsed_days_floor,
    elapsed_hours,
    haversine_km,
    month_name,
    normal_city,
    normal_zip,
    quarter_label,
    round2,
    season_of_month,
)


def test_round2_ties_to_even_on_the_scaled_double(spark):
    df = spark.createDataFrame([(0.125,), (0.545,), (0.575,), (1.015,), (2.675,), (10.10 * 1.25,)], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    assert got == [0.12, 0.55, 0.57, 1.01, 2.68, 12.62]


def test_money_cast_keeps_cents(spark):
    from starmart.functions import money

    got = spark.createDataFrame([(10.125,), (-3.005,)], "x double").select(money("x")).collect()
    assert [str(r[0]) for r in got] == ["10.12", "-3.00"]


def test_elapsed_days_floor_rounds_toward_minus_infinity(spark):
    ts = lambda s: dt.datetime.fromisoformat(s)
    rows = [
        (ts("2017-01-10 00:00:00"), ts("2017-01-09 18:00:00"), -1),
        (ts("2017-01-10 00:00:00"), ts("2017-01-10 23:00:00"), 0),
        (ts("2017-01-10 12:00:00"), ts("2017-01-11 06:00:00"), 0),
        (ts("2017-01-10 00:00:00"), ts("2017-01-11 00:00:00"), 1),
    ]
    df = spark.createDataFrame(rows, "est timestamp_ntz, dlv timestamp_ntz, want int")
    for r in df.select(elapsed_days_floor("est", "dlv").alias("got"), "want").collect():
        assert r.got == r.want


def test_elapsed_hours_ignore_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2017, 10, 14), dt.datetime(2017, 10, 16))], "a timestamp_ntz, b timestamp_ntz"
        )
        assert df.select(elapsed_hours("a", "b")).first()[0] == 48.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_calendar_labels(spark):
    df = spark.createDataFrame([(m,) for m in range(1, 13)], "m int")
    rows = df.select("m", month_name("m").alias("n"), season_of_month("m").alias("s"), quarter_label(F.lit(4)).alias("q")).collect()
    names = {r.m: r.n for r in rows}
    seasons = {r.m: r.s for r in rows}
    assert names[1] == "Styczeń" and names[12] == "Grudzień" and names[10] == "Październik"
    assert [seasons[m] for m in (12, 1, 2)] == ["Zima"] * 3
    assert seasons[3] == "Wiosna" and seasons[6] == "Lato" and seasons[11] == "Jesień"
    assert rows[0].q == "Q4"


def test_normal_forms(spark):
    df = spark.createDataFrame([("São  Paulo ", " 1037"), ("CAMPO GRANDE", "123456"), ("são", "01037")], "c string, z string")
    got = df.select(normal_city("c"), normal_zip("z")).collect()
    assert [tuple(r) for r in got] == [("sao paulo", "01037"), ("campo grande", "123456"), ("sao", "01037")]


def test_haversine_quarter_meridian(spark):
    df = spark.range(1).select(haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(90.0)))
    assert abs(df.first()[0] - 6371.0 * 3.141592653589793 / 2) < 1e-6


def test_scale_conf_sizes_partitions_to_input():
    from starmart.session import scale_conf

    conf = scale_conf(100 << 40, executor_cores=4, executors=1000)
    assert int(conf["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20)
    small = scale_conf(1 << 20, executor_cores=8, executors=1)
    assert small["spark.sql.shuffle.partitions"] == "16"


def test_accents_of_every_script_are_stripped(spark):
    from starmart.functions.text import strip_accents

    row = spark.createDataFrame([("jẽ ế Ǻ ά",)], "t string").select(strip_accents("t").alias("t")).first()
    assert row.t == "je e A α"
