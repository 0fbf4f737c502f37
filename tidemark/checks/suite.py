"""Check suites: run named checks and report failures, severity and outcome.

Row-level checks on the same table are counted together in one aggregate of
``count_if`` columns, so a table is scanned once for all of them; checks
that need a grouping or a join (unique, referential integrity, row count)
count their own violation rows.  So do generic checks and a user's own
functions.  Offending rows can be stored per check.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.checks.validate import ROW_LEVEL_MODES, row_predicate, validate

def _threshold(spec: str):
    """Parse a threshold such as ``'> 100'`` or ``'!= 0'`` into (op, number)."""
    spec = spec.strip()
    for sym in (">=", "<=", "!=", "<>", "==", ">", "<", "="):
        if spec.startswith(sym):
            return sym, int(spec[len(sym):].strip())
    raise ValueError(f"bad threshold {spec!r}")


def _test(failures, spec: str):
    sym, n = _threshold(spec)
    return {">": failures > n, ">=": failures >= n, "<": failures < n, "<=": failures <= n,
            "=": failures == n, "==": failures == n, "!=": failures != n, "<>": failures != n}[sym]


@dataclass
class SuiteCheck:
    """One check of a suite.

    ``validation_type`` is a mode of ``validate`` or a function that returns
    offending rows, such as those of ``checks.generic``.  A function is called
    with the table, ``column_name`` if there is one, and ``config`` by name.
    Its failures are its rows, the sum of ``failure_column`` or the aggregate ``failure_count``
    over them, where given.
    """

    name: str
    table: DataFrame
    validation_type: str | Callable[..., DataFrame]
    column_name: str | None = None
    config: dict = field(default_factory=dict)
    severity: str = "error"          # error | warn
    warn_if: str = "!= 0"
    error_if: str = "!= 0"
    where: str | None = None
    failure_column: str | None = None
    failure_count: Column | None = None

    def counted(self) -> Column:
        """The aggregate of the offending rows that counts the failures."""
        if self.failure_count is not None:
            return self.failure_count
        return F.coalesce(F.sum(self.failure_column), F.lit(0)) if self.failure_column else F.count(F.lit(1))

    def violations(self) -> DataFrame:
        source = self.table.where(F.expr(self.where)) if self.where else self.table
        if callable(self.validation_type):
            return self.validation_type(source, *([self.column_name] if self.column_name else []), **self.config)
        return validate(source, self.validation_type, self.column_name, **self.config)


def _outcome(check: SuiteCheck, failures):
    if check.severity not in ("error", "warn"):
        raise ValueError(f"severity must be 'error' or 'warn', not {check.severity!r}")
    passed = failures == 0
    if check.severity == "error":
        return (F.when(passed, "pass").when(_test(failures, check.error_if), "error")
                .when(_test(failures, check.warn_if), "warn").otherwise("pass"))
    return F.when(passed, "pass").when(_test(failures, check.warn_if), "warn").otherwise("pass")


def outcome_of(check: SuiteCheck, failures: int) -> str:
    """``pass``, ``warn`` or ``error`` for a number of failures."""
    if failures and check.severity == "error" and _test(failures, check.error_if):
        return "error"
    return "warn" if failures and _test(failures, check.warn_if) else "pass"


def run_suite(checks: list[SuiteCheck], store_failures_as: str | None = None) -> DataFrame:
    """``(check_name, failures, severity, outcome)``, one row per check.

    With ``store_failures_as`` each check's offending rows are written to
    ``failures/<store_failures_as>/<check_name>`` as well.
    """
    parts = []
    groups: dict[int, list[SuiteCheck]] = {}
    for check in checks:
        if check.validation_type in ROW_LEVEL_MODES:
            groups.setdefault(id(check.table), []).append(check)
    for mine in groups.values():
        aggs = []
        for i, check in enumerate(mine):
            pred = row_predicate(check.validation_type, check.column_name, **check.config)
            if check.where:
                pred = F.expr(f"({check.where})") & pred
            aggs.append(F.count_if(F.coalesce(pred, F.lit(False))).alias(f"c{i}"))
        counts = mine[0].table.agg(*aggs)
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(check.name).alias("check_name"), F.col(f"c{i}").cast("bigint").alias("failures"),
                     F.lit(check.severity).alias("severity"), _outcome(check, F.col(f"c{i}")).alias("outcome"))
            for i, check in enumerate(mine)
        ]))))
    for check in checks:
        if check.validation_type in ROW_LEVEL_MODES:
            continue
        n = F.col("failures")
        parts.append(check.violations().agg(check.counted().cast("bigint").alias("failures")).select(
            F.lit(check.name).alias("check_name"), "failures", F.lit(check.severity).alias("severity"),
            _outcome(check, n).alias("outcome")))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    if store_failures_as:
        from tidemark.sources.sinks import store_failures

        for check in checks:
            store_failures(check.violations(), f"{store_failures_as}/{check.name}")
    return report
