"""Audits and the quarantine, on made-up rows and the test tables."""

import logging

import pytest
from pyspark.sql import functions as F

from tests.helpers import data_dir
from tidemark.checks import audit, generic
from tidemark.checks.suite import SuiteCheck
from tidemark.jobs import checks as jobs
from tidemark.storage import new_run_dir


def _orders(spark):
    return spark.createDataFrame([(1, 7, "placed"), (1, None, "x"), (2, None, "shipped")], "id int, user_id int, status string")


def test_audit_counts_and_stores_rows_in_one_scan(spark):
    orders, scans = _orders(spark), spark.sparkContext.accumulator(0)

    @F.udf("int")
    def seen(value):
        scans.add(1)
        return value

    counted = spark.createDataFrame(orders.select("id", seen("user_id").alias("user_id"), "status").rdd, orders.schema)
    scans.value = 0
    location = new_run_dir(spark, "audit-test")
    report = audit.run_audit([
        SuiteCheck("users", counted, "not_null", "user_id", warn_if="> 0", error_if="> 5"),
        SuiteCheck("statuses", counted, "accepted_values", "status", dict(values=["placed"]), severity="warn"),
        SuiteCheck("none", counted, "not_null", "id"),
        SuiteCheck("ids", orders, "unique", "id"),
        SuiteCheck("same", orders, generic.equality, config=dict(b=orders.where("id = 2")), failure_count=generic.equality_failures()),
    ], location)
    assert scans.value == 3
    assert {r["check_name"]: (r["failures"], r["outcome"]) for r in report.collect()} == {
        "users": (2, "warn"), "statuses": (2, "warn"), "none": (0, "pass"), "ids": (1, "error"), "same": (4, "error")}
    stored = {name: audit.offending_rows(spark, location, name) for name in ("users", "statuses", "none", "ids")}
    assert stored["none"] is None and stored["ids"].collect()[0]["duplicate_count"] == 2
    assert sorted(r["status"] for r in stored["users"].collect()) == sorted(r["status"] for r in stored["statuses"].collect()) == ["shipped", "x"]


def test_broken_checks_leave_the_others_in_the_report(spark, caplog):
    orders = _orders(spark)

    def fails(rows):
        raise LookupError("made up")

    with caplog.at_level(logging.CRITICAL):
        report = audit.run_audit([
            SuiteCheck("users", orders, "not_null", "user_id", severity="warn"), SuiteCheck("typo", orders, "not_null", "no_such_column"),
            SuiteCheck("own", orders, fails, severity="warn"), SuiteCheck("later", orders, lambda rows: rows.where(F.raise_error(F.lit("made up")) > 0)),
        ])
    found = {r["check_name"]: (r["failures"], r["outcome"]) for r in report.collect()}
    assert found == {"users": (2, "warn"), "typo": (None, "error"), "own": (None, "error"), "later": (None, "error")}
    with pytest.raises(audit.AuditFailed, match="later, own, typo"):
        audit.require_passed(report)
    assert audit.require_passed(report.where("outcome = 'warn'")).count() == 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_source_audit_agrees_with_the_checks_themselves(spark, scale):
    source, location = data_dir(scale), new_run_dir(spark, "audit-test")
    report = {r["check_name"]: r for r in jobs.source_audit(spark, source, location).collect()}
    assert len(report) == 8
    for name in ("validate_unique", "validate_email_format", "check_relationships_where", "check_mutually_exclusive_ranges"):
        expected = getattr(jobs, name)(spark, source).count()
        stored = audit.offending_rows(spark, location, name)
        assert report[name]["failures"] == expected == (stored.count() if stored else 0)
        assert report[name]["outcome"] == ("pass" if not expected else report[name]["severity"])
    assert report["check_equal_rowcount"]["failures"] == jobs.check_equal_rowcount(spark, source).agg(F.sum("diff_count")).first()[0]
    assert report["check_accepted_range"]["failures"] == jobs.check_accepted_range(spark, source).where("status = 'success'").count()
    with pytest.raises(audit.AuditFailed):
        jobs.source_audit(spark, source, stop_build=True)


def test_quarantine_keeps_every_row_on_one_side(spark):
    source, location = data_dir("odd"), new_run_dir(spark, "quarantine-test")
    copies = {r["source_table"]: r["n"] for r in jobs.source_quarantine(spark, source, location).groupBy("source_table").agg(F.sum("copies").alias("n")).collect()}
    clean = {name: spark.read.parquet(f"{location}/{name}/clean=true") for name in copies}
    for name, rows in clean.items():
        raw = spark.read.parquet(f"{source}/{name}.parquet")
        assert rows.columns == raw.columns and rows.count() + copies[name] == raw.count()
    assert clean["payments"].join(clean["shop_orders"], F.col("orderid") == clean["shop_orders"]["id"], "left_anti").count() == 0
