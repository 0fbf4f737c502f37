"""The project's declared column tests on the staged and mart tables.

Fifteen tests: ``unique`` and ``not_null`` on each model's key,
``not_null`` on the foreign keys, the order-to-customer relationship and the
accepted order statuses.  Row-level tests of one table are computed in one
aggregate over that table; each ``unique`` test is one grouping and the
relationship test one anti join.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Order statuses the orders model accepts.
ORDER_STATUSES = ("placed", "shipped", "completed", "returned", "return_pending")


@dataclass(frozen=True)
class ColumnTest:
    test: str                       # not_null | unique | relationships | accepted_values
    model: str
    column: str
    to_model: str | None = None     # relationships: parent model
    to_column: str | None = None    # relationships: parent column
    values: tuple = field(default=())  # accepted_values

    @property
    def name(self) -> str:
        return f"{self.test}__{self.model}__{self.column}"


DECLARED_TESTS = (
    ColumnTest("unique", "stg_customers", "customer_id"),
    ColumnTest("not_null", "stg_customers", "customer_id"),
    ColumnTest("unique", "stg_orders", "order_id"),
    ColumnTest("not_null", "stg_orders", "order_id"),
    ColumnTest("not_null", "stg_orders", "customer_id"),
    ColumnTest("relationships", "stg_orders", "customer_id", "stg_customers", "customer_id"),
    ColumnTest("accepted_values", "stg_orders", "status", values=ORDER_STATUSES),
    ColumnTest("unique", "stg_payments", "id"),
    ColumnTest("not_null", "stg_payments", "id"),
    ColumnTest("not_null", "stg_payments", "order_id"),
    ColumnTest("unique", "dim_customers", "customer_id"),
    ColumnTest("not_null", "dim_customers", "customer_id"),
    ColumnTest("unique", "fct_orders", "order_id"),
    ColumnTest("not_null", "fct_orders", "order_id"),
    ColumnTest("not_null", "fct_orders", "customer_id"),
)


def _report_row(df: DataFrame, t: ColumnTest, failures) -> DataFrame:
    return df.select(
        F.lit(t.name).alias("test_name"),
        F.lit(t.model).alias("model"),
        F.lit(t.column).alias("column_name"),
        failures.cast("bigint").alias("failures"),
    )


def _predicate(t: ColumnTest):
    c = F.col(t.column)
    return c.isNull() if t.test == "not_null" else (c.isNotNull() & ~c.isin(*t.values))


def run_column_tests(models: dict[str, DataFrame], tests=DECLARED_TESTS) -> DataFrame:
    """``(test_name, model, column_name, failures, status)``, one row per test.

    Per model, the row-level tests and one ``unique`` test share a single
    grouping on the unique column: each group carries its row count and
    the count of failing rows per row-level test, so one shuffle answers
    them all.  Further ``unique`` tests group on their own; relationships
    are one anti join.
    """
    parts = []
    for model in dict.fromkeys(t.model for t in tests):
        mine = [t for t in tests if t.model == model]
        row_level = [t for t in mine if t.test in ("not_null", "accepted_values")]
        uniques = [t for t in mine if t.test == "unique"]
        shared = uniques[0] if uniques else None
        df = models[model]
        aggs = [F.count_if(_predicate(t)).alias(f"f{i}") for i, t in enumerate(row_level)]
        if shared is not None:
            grouped = df.groupBy(shared.column).agg(F.count(F.lit(1)).alias("__n"), *aggs)
            key = F.col(shared.column)
            counts = grouped.agg(
                F.count_if(key.isNotNull() & (F.col("__n") > 1)).alias("u"),
                *[F.sum(f"f{i}").alias(f"f{i}") for i in range(len(row_level))],
            )
        elif aggs:
            counts = df.agg(*aggs)
        else:
            counts = None
        if counts is not None:
            rows = [(t, F.col(f"f{i}")) for i, t in enumerate(row_level)]
            if shared is not None:
                rows.append((shared, F.col("u")))
            parts.append(counts.select(F.inline(F.array(*[
                F.struct(F.lit(t.name).alias("test_name"), F.lit(t.model).alias("model"),
                         F.lit(t.column).alias("column_name"),
                         F.coalesce(value, F.lit(0)).cast("bigint").alias("failures"))
                for t, value in rows
            ]))))
        for t in uniques[1:]:
            repeated = (
                df.where(F.col(t.column).isNotNull()).groupBy(t.column).count().where(F.col("count") > 1)
                .agg(F.count(F.lit(1)).alias("n"))
            )
            parts.append(_report_row(repeated, t, F.col("n")))
        for t in mine:
            if t.test == "relationships":
                child = df.where(F.col(t.column).isNotNull()).select(F.col(t.column).alias("k"))
                parent = models[t.to_model].select(F.col(t.to_column).alias("k")).distinct()
                orphans = child.join(parent, "k", "left_anti").agg(F.count(F.lit(1)).alias("n"))
                parts.append(_report_row(orphans, t, F.col("n")))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("error"))
