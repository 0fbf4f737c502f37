import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators import generators, reshape, sets
from tidemark.operators.ordering import dev_limit, with_row_position
from tidemark.operators.values import column_values, single_value
from tidemark.operators.windows import deduplicate, first_row_per_group, neighbor


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_star_excludes_any_case_and_renames(spark):
    df = spark.createDataFrame([("a", "b", "c")], "field_1 string, FIELD_2 string, field_3 string")
    out = reshape.star(df, exclude=["field_2"], prefix="p_", suffix="_s")
    assert out.columns == ["p_field_1_s", "p_field_3_s"]
    assert reshape.star(df, exclude=["FIELD_1", "field_2", "Field_3"]).columns == []


def test_nullcheck_only_exact_empty(spark):
    df = spark.createDataFrame([("", " ", 1), ("x", None, None)], "a string, b string, c int")
    out = reshape.nullcheck_table(df)
    assert _rows(out) == _rows(spark.createDataFrame([(None, " ", 1), ("x", None, None)], df.schema))
    assert _rows(reshape.nullcheck_table(out)) == _rows(out)


def test_lowercase_columns_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "Id int, NAME int")
    assert reshape.lowercase_columns(df).columns == ["id", "name"]
    with pytest.raises(ValueError):
        reshape.lowercase_columns(spark.createDataFrame([(1, 2)], "a int, A int"))


def test_pivot_absent_cells_are_zero_and_names_slugified(spark):
    df = spark.createDataFrame([("S", "red"), ("S", "blue"), ("M", "red"), ("L", None), ("L", "o'range")],
                               "size string, color string")
    out = reshape.pivot(df, ["size"], "color", ["red", "blue", "o'range"], quote_identifiers=False)
    assert out.columns == ["size", "red", "blue", "orange"]
    assert _rows(out) == [("L", 0, 0, 1), ("M", 1, 0, 0), ("S", 1, 1, 0)]


def test_pivot_by_patterns(spark):
    df = spark.createDataFrame([("S", "Red"), ("S", "dark red"), ("M", "blue")], "size string, color string")
    assert _rows(reshape.pivot(df, ["size"], "color", ["%red", "b%"], cmp="ilike")) == [("M", 0, 1), ("S", 2, 0)]
    assert _rows(reshape.pivot(df, ["size"], "color", ["%red", "b%"], cmp="like")) == [("M", 0, 1), ("S", 1, 0)]


def test_unpivot_keeps_nulls_and_prints_text(spark):
    df = spark.createDataFrame([(1, dt.date(2018, 1, 2), None, True), (2, None, "b", False)],
                               "id int, created date, seg string, flag boolean")
    out = reshape.unpivot(df, exclude=["id"], remove=["seg"])
    assert _rows(out) == [(1, "created", "2018-01-02"), (1, "flag", "true"), (2, "created", None),
                          (2, "flag", "false")]


def test_generate_series_and_errors(spark):
    assert [r[0] for r in generators.generate_series(spark, 10).orderBy("generated_number").collect()] == list(
        range(1, 11))
    with pytest.raises(ValueError):
        generators.generate_series(spark, 0)


def test_date_spines(spark):
    days = generators.date_spine(spark, "day", dt.date(2018, 1, 1), dt.date(2018, 1, 10))
    assert days.count() == 9 and days.columns == ["date_day"]
    months = [r[0] for r in generators.date_spine(spark, "month", dt.date(2018, 1, 31), dt.date(2018, 4, 1))
              .orderBy("date_month").collect()]
    assert months == [dt.date(2018, 1, 31), dt.date(2018, 2, 28), dt.date(2018, 3, 31)]
    hours = generators.date_spine(spark, "hour", dt.datetime(2018, 1, 1, 22), dt.datetime(2018, 1, 2, 1))
    assert hours.count() == 3
    with pytest.raises(ValueError):
        generators.date_spine(spark, "day", dt.date(2018, 1, 2), dt.date(2018, 1, 2))


def test_union_relations_first_seen_type_and_origin(spark):
    a = spark.createDataFrame([(1, "x", "12"), (2, "y", None)], "id int, name string, favorite_number string")
    b = spark.createDataFrame([(3, "blue", 7)], "id int, favorite_color string, favorite_number int")
    out = sets.union_relations([("a", a), ("b", b)])
    assert out.columns == ["_source_relation", "id", "name", "favorite_number", "favorite_color"]
    assert out.schema["favorite_number"].dataType.simpleString() == "string"
    assert _rows(out) == [("a", 1, "x", "12", None), ("a", 2, "y", None, None), ("b", 3, None, "7", "blue")]
    text = spark.createDataFrame([(" 87 ",), ("n/a",), ("",)], "n string")
    nums = spark.createDataFrame([(5,)], "n bigint")
    conv = sets.union_relations([("nums", nums), ("text", text)], source_column_name=None)
    assert sorted(r[0] for r in conv.collect() if r[0] is not None) == [5, 87]
    with pytest.raises(ValueError):
        sets.union_relations([("a", a)], include=["id"], exclude=["name"])


def test_except_distinct_treats_null_as_value(spark):
    a = spark.createDataFrame([(1,), (1,), (None,), (2,)], "v int")
    b = spark.createDataFrame([(None,), (2,)], "v int")
    assert _rows(sets.except_distinct(a, b)) == [(1,)]


def test_first_row_per_group_and_window_dedupe_agree(spark):
    rows = [(1, "a", 3), (1, "b", 5), (1, "b", 5), (2, None, 1), (2, "c", None), (3, None, None)]
    df = spark.createDataFrame(rows, "k int, s string, v int")
    by_agg = first_row_per_group(df, ["k"], ["v"], descending=True)
    by_window = deduplicate(df, ["k"], [F.col("v").desc_nulls_last()])
    assert _rows(by_agg) == _rows(by_window) == [(1, "b", 5), (2, None, 1), (3, None, None)]
    assert _rows(first_row_per_group(by_agg, ["k"], ["v"], descending=True)) == _rows(by_agg)


@pytest.mark.parametrize("direction", ["previous", "next"])
def test_bucketed_neighbor_equals_plain_window(spark, direction):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        key = 1 if rnd.random() < 0.4 else rnd.choice([None, 2, 3, 4])   # a hot key and a NULL group
        rows.append((i, key, rnd.randrange(0, 50), rnd.choice([None, rnd.randrange(1000)])))
    df = spark.createDataFrame(rows, "id int, k int, t int, v int")
    order = [F.col("t"), F.col("id")]
    plain = neighbor(df, ["k"], order, "v", "n", direction, last_flag="last")
    bucketed = neighbor(df, ["k"], order, "v", "n", direction, bucket=F.floor(F.col("t") / 7), last_flag="last")
    assert _rows(plain) == _rows(bucketed)


def test_row_position_is_a_total_order(spark):
    rows = [(i % 7 if i % 5 else None, i) for i in range(300)]
    df = spark.createDataFrame(rows, "d int, id int").repartition(5)
    order = [F.col("d").desc_nulls_first(), F.col("id")]
    got = _rows(with_row_position(df, order, "pos"))
    expected = _rows(df.select(F.row_number().over(Window.orderBy(*order)).alias("pos"), "d", "id"))
    assert got == expected


def test_column_values_top_k_and_default(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",), (None,), (None,), ("c",)], "m string")
    got = [tuple(r) for r in column_values(df, "m", max_records=3).orderBy("rank").collect()]
    assert got == [("b", 2, 1), (None, 2, 2), ("a", 1, 3)]
    by_name = column_values(df, "m", max_records=2, order_by=[F.col("value").desc_nulls_last()])
    assert [r["value"] for r in by_name.orderBy("rank").collect()] == ["c", "b"]
    assert column_values(df, "m", max_records=2, default=["none"]).count() == 2
    empty = column_values(df, "m", max_records=3, default=["none"], where="m = 'zzz'")
    assert [tuple(r) for r in empty.collect()] == [("none", 0, 1)]


def test_single_value_default_when_empty(spark):
    df = spark.createDataFrame([(3,), (4,)], "v int")
    assert single_value(df.where("v > 3")).collect()[0][0] == 4
    assert single_value(df.where("v > 9"), default=-1).collect()[0][0] == -1


def test_dev_limit(spark):
    df = spark.range(250).withColumnRenamed("id", "k")
    assert dev_limit(df, "dev", [F.col("k")], cap=100).count() == 100
    assert dev_limit(df, "prod", [F.col("k")], cap=100).count() == 250


def test_bucketed_carry_forward_equals_plain_window(spark):
    from tidemark.operators.windows import carry_forward

    rnd = random.Random(11)
    rows = []
    for i in range(500):
        key = 1 if rnd.random() < 0.5 else rnd.choice([None, 2, 3])
        rows.append((i, key, rnd.randrange(0, 60), rnd.choice([None, None, None, rnd.randrange(1000)])))
    df = spark.createDataFrame(rows, "id int, k int, t int, v int")
    plain = carry_forward(df, ["k"], ["t", "id"], "v", "cf")
    bucketed = carry_forward(df, ["k"], ["t", "id"], "v", "cf", bucket=F.floor(F.col("t") / 9))
    assert _rows(plain) == _rows(bucketed)


def test_star_through_alias_and_distinct_pivot(spark):
    a = spark.createDataFrame([(1, "x")], "id int, v string")
    b = spark.createDataFrame([(1, "y")], "id int, v string")
    joined = a.alias("a").join(b.alias("b"), F.col("a.id") == F.col("b.id"))
    picked = joined.select(*reshape.star_columns(b, exclude=["ID"], relation_alias="b", prefix="b_"))
    assert [tuple(r) for r in picked.collect()] == [("y",)] and picked.columns == ["b_v"]
    df = spark.createDataFrame([("S", "red"), ("S", "red"), ("M", "blue")], "size string, color string")
    out = reshape.pivot(df, ["size"], "color", ["red", "blue"], agg="count", then_value=F.col("color"),
                        else_value=None, distinct=True)
    assert _rows(out) == [("M", 0, 1), ("S", 1, 0)]


def test_names_match_in_any_case(spark):
    from tidemark.checks.generic import equality
    from tidemark.operators.reshape import unpivot

    a = spark.createDataFrame([(1, 1.234)], "id int, Price double")
    b = spark.createDataFrame([(1, 1.231)], "id int, price double")
    assert unpivot(a, exclude=["ID"]).columns == ["id", "field_name", "value"]
    assert equality(a, b, precision=2).count() == 0 and equality(a, b).count() == 2
