"""Wall clocks and dates do not depend on the session time zone."""

import datetime as dt

from pyspark.sql import functions as F

from fleetops.functions.times import utc_date, utc_format, zone_wall

UTC = dt.timezone.utc


def test_wall_clocks_ignore_the_session_zone(spark):
    # 06:59:35 UTC on 2024-11-03 falls in the hour New York's clock repeats.
    instants = [dt.datetime(2024, 11, 3, 6, 59, 35, tzinfo=UTC),
                dt.datetime(2024, 3, 31, 1, 30, tzinfo=UTC),
                dt.datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)]
    df = spark.createDataFrame([(t,) for t in instants], "ts timestamp")
    out = df.select(utc_format(F.col("ts"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("u"),
                    F.date_format(zone_wall(F.col("ts"), "Europe/Prague"),
                                  "yyyy-MM-dd HH:mm:ss").alias("p"),
                    utc_date(F.col("ts")).cast("string").alias("d"))
    want = [("2024-11-03 06:59:35.000000", "2024-11-03 07:59:35", "2024-11-03"),
            ("2024-03-31 01:30:00.000000", "2024-03-31 03:30:00", "2024-03-31"),
            ("1969-12-31 23:59:59.999999", "1970-01-01 00:59:59", "1969-12-31")]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kathmandu"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [tuple(r) for r in out.collect()] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_configure_session_sets_runtime_settings(spark):
    from fleetops.session import RUNTIME_SETTINGS, configure_session

    configure_session(spark)
    for key, value in RUNTIME_SETTINGS.items():
        assert spark.conf.get(key) == value
