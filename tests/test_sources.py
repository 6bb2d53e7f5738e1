"""Sources: raw landing files, routing and the UTC load time."""

import datetime as dt

from pyspark.sql import functions as F

from cartwheel.functions import utc_wall_time
from cartwheel.sources.landing import feed_of


def test_routing_takes_the_first_marker(spark):
    paths = ["shopify/a.json", "x/myshopify/a.json", "newstore/shopify/a.json", "newstore/a.json", "shiphawk/newstore/a.json",
             "shiphawk/a.json", "Shopify/a.json", "shopify.json"]
    df = spark.createDataFrame([(p,) for p in paths], "path STRING")
    got = {r.path: r.feed for r in df.select("path", feed_of(F.col("path")).alias("feed")).collect()}
    assert got == {
        "shopify/a.json": "shopify", "x/myshopify/a.json": "shopify", "newstore/shopify/a.json": "shopify",
        "newstore/a.json": "newstore", "shiphawk/newstore/a.json": "newstore", "shiphawk/a.json": "shiphawk",
        "Shopify/a.json": None, "shopify.json": None,
    }


def test_load_time_is_utc_whatever_the_session_zone(spark):
    instant = dt.datetime(2026, 11, 1, 5, 30, tzinfo=dt.timezone.utc)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Asia/Kolkata", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(instant,)], "t TIMESTAMP")
            assert df.select(utc_wall_time(F.col("t")).alias("u")).first().u == dt.datetime(2026, 11, 1, 5, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
