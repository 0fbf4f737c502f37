"""Column functions against plain-Python definitions on generated rows."""

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark import functions as fn

_rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(-10**12, 10**12)),
              st.one_of(st.none(), st.text(max_size=12))),
    min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=_rows)
def test_surrogate_key_and_buckets_match_python(spark, rows):
    df = spark.createDataFrame(rows, "n bigint, s string")
    got = [tuple(r) for r in df.select(
        "n", "s", fn.surrogate_key("n", "s").alias("k"), fn.width_bucket("n", -1000, 1000, 7).alias("b"),
        fn.safe_add("n", "n").alias("a")).collect()]
    for n, s, key, bucket, added in got:
        text = f"{'' if n is None else n}-{'' if s is None else s}"
        assert key == hashlib.md5(text.encode("utf-8")).hexdigest()
        if n is None:
            assert bucket is None
        elif n < -1000:
            assert bucket == 0
        elif n >= 1000:
            assert bucket == 8
        else:
            assert bucket == (n + 1000) * 7 // 2000 + 1
        assert added == 2 * (n or 0)
