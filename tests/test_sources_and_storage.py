import csv
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import data_dir
from tidemark.sources import catalog, raw, seeds, sinks
from tidemark.storage import VersionedTable, new_run_dir


def test_declared_schema_selects_and_rejects(spark):
    df = spark.createDataFrame([(1, "a", "b", "x")], "ID bigint, first_name string, last_name string, extra string")
    assert raw.apply_declaration(df, raw.CUSTOMERS).columns == ["id", "first_name", "last_name"]
    with pytest.raises(ValueError, match="missing column last_name"):
        raw.apply_declaration(df.drop("last_name"), raw.CUSTOMERS)
    with pytest.raises(ValueError, match="declared bigint"):
        raw.apply_declaration(df.withColumn("ID", F.col("ID").cast("string")), raw.CUSTOMERS)


def test_ingest_report_counts_missing_keys(spark):
    frames = raw.register_sources(spark, data_dir("odd"))
    report = {r.source_table: (r.rows_read, r.rows_missing_key) for r in raw.ingest_report(frames).collect()}
    assert set(report) == {"customers", "orders", "payment"}
    assert spark.table("payment").columns == [f.name for f in raw.PAYMENT.schema.fields]


def test_seed_csv_types_blanks_and_unicode(spark):
    folder = tempfile.mkdtemp(prefix="seed-")
    path = os.path.join(folder, "stores.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('store_id,store_name,opened_on,tax_rate\n1,"  Zoë, Café ",2018-01-02,0.05\n2,"",,\n3,,2019-12-31,\n')
    df = seeds.read_seed_csv(spark, path, {"store_id": "bigint", "opened_on": "date", "tax_rate": "double"})
    assert [tuple(r) for r in df.orderBy("store_id").collect()] == [
        (1, "  Zoë, Café ", dt.date(2018, 1, 2), 0.05), (2, None, None, None), (3, None, dt.date(2019, 12, 31), None)]


def test_like_patterns():
    assert catalog.like_to_regex("VISITS%").fullmatch("visits_web")
    assert catalog.like_to_regex("visits_").fullmatch("visitsX")
    assert not catalog.like_to_regex("visits_").fullmatch("visits")
    assert catalog.like_to_regex("a.b%").fullmatch("A.Bc") and not catalog.like_to_regex("a.b").fullmatch("axb")


def test_union_by_pattern_over_catalog(spark):
    src = data_dir("sf0.001")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS shop_test LOCATION '{new_run_dir(spark, 'db')}'")
    for name in ("visits_web", "visits_app", "stores"):
        spark.sql(f"DROP TABLE IF EXISTS shop_test.{name}")
        spark.sql(f"CREATE TABLE shop_test.{name} USING parquet LOCATION '{src}/{name}.parquet'")
    assert catalog.relations_by_pattern(spark, "SHOP_%", "visits%") == ["shop_test.visits_app", "shop_test.visits_web"]
    assert catalog.relations_by_prefix(spark, "shop_test", "visits_", exclude="%app%") == ["shop_test.visits_web"]
    out = catalog.union_by_pattern(spark, "shop_test", "visits%")
    assert out.count() == spark.table("shop_test.visits_web").count() + spark.table("shop_test.visits_app").count()
    with pytest.raises(ValueError):
        catalog.union_by_pattern(spark, "shop_test", "nothing%")


def test_versioned_table_keeps_last_committed_version(spark):
    table = VersionedTable(spark, new_run_dir(spark, "versions"))
    assert not table.exists()
    table.write(spark.range(3), tag="a")
    # A write that fails mid-way leaves no committed version behind.
    with pytest.raises(Exception):
        table.write(spark.range(5).select(F.assert_true(F.col("id") < 4).alias("x")), tag="b")
    assert table.read().count() == 3 and table.tag() == "a"
    table.write(spark.range(7), tag="c")
    assert table.read().count() == 7 and table.tag() == "c" and table.read(1).count() == 3


def test_append_history_is_idempotent_per_key(spark):
    location = new_run_dir(spark, "history")
    df = spark.range(10)
    first = sinks.append_audit(location, [("t", df)], "run_1", dt.datetime(2020, 1, 1), "prod")
    again = sinks.append_audit(location, [("t", df), ("u", df)], "run_1", dt.datetime(2020, 1, 2), "prod")
    assert first.count() == 1 and again.count() == 2
    assert {r.run_at for r in again.collect()} == {dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)}


def test_store_failures_replaces_copy(spark):
    bad = spark.createDataFrame([("x", "bad")], "status string, validation_error string")
    sinks.store_failures(bad, "t1")
    again = sinks.store_failures(bad.union(bad), "t1")
    assert again.count() == 2


def test_seed_csv_keeps_quotes_line_breaks_and_backslashes(spark, tmp_path):
    text = ['say "hi"', "two\nlines", "ends in \\", " blank, comma ", '"\\"']
    with open(tmp_path / "seed.csv", "w", newline="") as file:
        csv.writer(file, quoting=csv.QUOTE_ALL).writerows([["id", "text"], *enumerate(text)])
    rows = seeds.read_seed_csv(spark, str(tmp_path / "seed.csv"), {"id": "int"}).collect()
    assert {r["id"]: r["text"] for r in rows} == dict(enumerate(text))
