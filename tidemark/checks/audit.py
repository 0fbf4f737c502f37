"""Audits: suites that store every offending row, survive broken checks and can stop a build.

Row-level checks of a table tag each row with the checks that it fails, and one scan writes
the tagged rows by check.  Failures are counted while they are written, so nothing is read
again.  A check that raises an error is reported as such, and the others go on.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.checks.suite import SuiteCheck, outcome_of
from tidemark.checks.validate import ROW_LEVEL_MODES, row_predicate
from tidemark.storage import new_run_dir, path_exists

log = logging.getLogger(__name__)

REPORT = "check_name string, severity string, failures bigint, outcome string, error string"


class AuditFailed(RuntimeError):
    """An audit has an outcome ``error``; what was to follow must not run."""


def _predicate(check: SuiteCheck):
    fails = row_predicate(check.validation_type, check.column_name, **check.config)
    return F.coalesce(F.expr(f"({check.where})") & fails if check.where else fails, F.lit(False))


def _store_tagged(checks: list[SuiteCheck], folder: str) -> dict[str, int]:
    """Write the rows of one table that fail row-level checks, by check; returns each check's count."""
    counts = Observation()
    table = checks[0].table.observe(counts, *(F.count_if(_predicate(c)).alias(c.name) for c in checks))
    tags = F.array_compact(F.array(*(F.when(_predicate(c), F.lit(c.name)) for c in checks)))
    table.withColumn("check_name", F.explode(tags)).write.mode("append").partitionBy("check_name").parquet(folder)
    return counts.get


def _store_rows(check: SuiteCheck, folder: str) -> dict[str, int]:
    """Write the offending rows of any other check; returns its failures."""
    counts = Observation()
    check.violations().observe(counts, check.counted().alias(check.name)).write.parquet(f"{folder}/check_name={check.name}")
    return counts.get


def run_audit(checks: list[SuiteCheck], location: str | None = None) -> DataFrame:
    """``(check_name, severity, failures, outcome, error)``, one row per check, stored and read back.

    ``location`` is a new folder for the report and the offending rows (see ``offending_rows``).
    A check that breaks has outcome ``error``, no failures and its message in ``error``.
    """
    spark = checks[0].table.sparkSession
    location = location or new_run_dir(spark, "audit")
    groups: dict = {}
    for check in checks:
        row_level = check.validation_type in ROW_LEVEL_MODES
        groups.setdefault(id(check.table) if row_level else check.name, (_store_tagged if row_level else lambda c, folder: _store_rows(c[0], folder), []))[1].append(check)

    found: dict[str, int] = {}
    errors: dict[str, str] = {}
    for store, own in groups.values():
        try:
            found |= store(own, f"{location}/rows")
        except Exception:  # one of them is broken: each runs by itself
            for check in own:
                try:
                    found |= store([check], f"{location}/rows")
                except Exception as error:
                    log.warning("check %s is broken: %s", check.name, error)
                    errors[check.name] = str(error).splitlines()[0]
    report = [(c.name, c.severity, found.get(c.name), "error" if c.name in errors else outcome_of(c, found[c.name] or 0), errors.get(c.name)) for c in checks]
    spark.createDataFrame(report, REPORT).coalesce(1).write.parquet(f"{location}/report")
    return spark.read.parquet(f"{location}/report")


def offending_rows(spark: SparkSession, location: str, check_name: str) -> DataFrame | None:
    """The stored offending rows of one check of an audit; None if there were none."""
    path = f"{location}/rows/check_name={check_name}"
    return spark.read.parquet(path) if path_exists(spark, path) else None


def require_passed(report: DataFrame) -> DataFrame:
    """The report itself, unless a check's outcome is ``error``: then ``AuditFailed`` stops the build."""
    failed = [r["check_name"] for r in report.where("outcome = 'error'").select("check_name").collect()]
    if failed:
        raise AuditFailed(f"stopped by {', '.join(sorted(failed))}")
    return report
