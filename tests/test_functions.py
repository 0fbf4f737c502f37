import datetime as dt
import hashlib
import math
from decimal import Decimal


from tidemark import functions as fn


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_cents_to_dollars_exact_and_null(spark):
    df = spark.createDataFrame([(1234,), (-5,), (None,), (0,), (12345678901234,)], "a bigint")
    got = [r[0] for r in df.select(fn.cents_to_dollars("a")).collect()]
    assert got == [Decimal("12.34"), Decimal("-0.05"), None, Decimal("0.00"), Decimal("123456789012.34")]
    assert df.select(fn.cents_to_dollars("a")).schema[0].dataType.simpleString() == "decimal(18,2)"


def test_surrogate_key_matches_md5_of_joined_text(spark):
    df = spark.createDataFrame([("a", None, dt.date(2018, 1, 2)), (None, None, None)], "x string, y bigint, d date")
    got = [r[0] for r in df.select(fn.surrogate_key("x", "y", "d")).collect()]
    assert got[0] == hashlib.md5("a--2018-01-02".encode()).hexdigest()
    assert got[1] == hashlib.md5("--".encode()).hexdigest()
    with_sentinel = df.select(fn.surrogate_key("x", "y", null_placeholder="~")).collect()[1][0]
    assert with_sentinel == hashlib.md5("~-~".encode()).hexdigest()


def test_safe_arithmetic(spark):
    df = spark.createDataFrame([(1, 2, 3), (None, 2, None), (None, None, None), (5, 0, 1)], "a int, b int, c int")
    out = _rows(df.select(fn.safe_add("a", "b", "c"), fn.safe_subtract("a", "b", "c"), fn.safe_divide("a", "b")))
    assert out == [(6, -4, 0.5), (2, -2, None), (0, 0, None), (6, 4, None)]


def test_width_bucket_edges(spark):
    df = spark.createDataFrame([(-1,), (0,), (9999,), (10000,), (99999,), (100000,), (None,)], "v bigint")
    got = [r[0] for r in df.select(fn.width_bucket("v", 0, 100000, 10)).collect()]
    assert got == [0, 1, 1, 2, 10, 11, None]


def test_haversine_against_python(spark):
    p = (40.7128, -74.0060, 42.3601, -71.0589)
    df = spark.createDataFrame([p, (None, 1.0, 2.0, 3.0)], "a double, b double, c double, d double")
    mi, km = df.select(fn.haversine_distance("a", "b", "c", "d"), fn.haversine_distance("a", "b", "c", "d", "km")) \
        .collect()[0]
    r = [math.radians(x) for x in p]
    h = math.sin((r[2] - r[0]) / 2) ** 2 + math.cos(r[0]) * math.cos(r[2]) * math.sin((r[3] - r[1]) / 2) ** 2
    expected = 2 * 3961 * math.asin(math.sqrt(h))
    assert abs(mi - expected) < 1e-9 and abs(km - expected * 1.60934) < 1e-9
    assert df.select(fn.haversine_distance("a", "b", "c", "d")).collect()[1][0] is None


def test_url_parts(spark):
    urls = [
        ("https://WWW.Shop.test:8443/a/b/?x=1&id=3#top",), ("android-app://app.test/https/shop.test/p",),
        ("shop.test/cart",), ("host?q=1",), ("host",), (None,), ("http://h/p?user_id=5&id=&utm_source=mail",),
    ]
    df = spark.createDataFrame(urls, "u string")
    got = _rows(df.select(fn.url_host("u"), fn.url_path("u"), fn.url_parameter("u", "id"),
                          fn.url_parameter("u", "utm_source")))
    assert got == [
        ("WWW.Shop.test:8443", "a/b/", "3#top", None),
        ("app.test", "/app.test/https/shop.test/p", None, None),
        ("shop.test", "cart", None, None),
        ("host", "", None, None),
        ("host", "host", None, None),
        (None, None, None, None),
        ("h", "p", "5", "mail"),
    ]


def test_slugify(spark):
    names = [("  Saltmarsh PLAZA #4 ",), ("24/7 Ashford-Vale",), (None,), ("",), ("Zoë -- Café",)]
    got = [r[0] for r in spark.createDataFrame(names, "s string").select(fn.slugify("s")).collect()]
    assert got == ["_saltmarsh_plaza_4_", "_247_ashford_vale", "", "", "zo_caf"]
    assert [fn.slugify_text(n[0]) for n in names] == got


def test_hour_start_ignores_daylight_saving(spark):
    from tidemark.functions.time import hour_start

    df = spark.createDataFrame([(dt.datetime(2019, 3, 10, 2, 30),), (dt.datetime(2019, 11, 3, 1, 45),), (None,)],
                               "t timestamp_ntz")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(hour_start("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [dt.datetime(2019, 3, 10, 2), dt.datetime(2019, 11, 3, 1), None]
