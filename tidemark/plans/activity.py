"""Who uses the shop, day by day, and when its logs fell silent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.windows import neighbor


def active_customers_daily(visits_web: DataFrame, visits_app: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``(day, active_1d, active_7d, active_28d, new_customers, returned, lapsed)`` from ``start`` to ``end``, both included.

    Each active day of a customer counts from that day until the next one or the end of the
    window, whichever comes first.  Such stretches don't overlap, so adding 1 at their start
    and taking it off at their end counts every customer once a day, in one pass.
    """
    seen = visits_web.select("customer_id", F.to_date("visited_at").alias("day")).unionAll(visits_app.select("customer_id", F.to_date("occurred_at")))
    days = seen.where("customer_id is not null").distinct()
    own = Window.partitionBy("customer_id").orderBy("day")  # at most one row a day
    days = days.select("day", F.lag("day").over(own).alias("before"), F.lead("day").over(own).alias("after"))

    change = lambda day, figure, by=1: F.struct(day.alias("on"), F.lit(figure).alias("figure"), F.lit(by).alias("change"))
    day, changes = F.col("day"), []
    for figure, length in (("active_1d", 1), ("active_7d", 7), ("active_28d", 28)):
        changes += [change(day, figure), change(F.least(F.date_add(day, length), F.col("after")), figure, -1)]  # least() passes over nulls
    changes += [
        F.when(F.col("before").isNull(), change(day, "new_customers")),
        F.when(F.datediff(day, "before") > 28, change(day, "returned")),
        F.when(F.col("after").isNull() | (F.datediff("after", day) > 28), change(F.date_add(day, 28), "lapsed")),
    ]
    eve = F.lit(start - dt.timedelta(days=1))
    summed = days.select(F.inline(F.array_compact(F.array(*changes)))).where(F.col("on") <= F.lit(end)).groupBy(F.greatest("on", eve).alias("day"))
    names = ["active_1d", "active_7d", "active_28d", "new_customers", "returned", "lapsed"]
    summed = summed.pivot("figure", names).agg(F.sum("change"))
    calendar = days.sparkSession.range(1).select(F.explode(F.sequence(eve, F.lit(end))).alias("day"))
    daily = calendar.join(summed, "day", "left").fillna(0)
    so_far = Window.orderBy("day")  # one row a day
    figures = [F.sum(c).over(so_far).alias(c) if c.startswith("active") else F.col(c) for c in names]
    return daily.select("day", *figures).where(F.col("day") >= F.lit(start))


def silent_stretches(log: DataFrame, time: str, most: int = 100, rows_per_bucket: int | None = None) -> DataFrame:
    """``(gap_rank, gap_start, gap_end, length_us)``: the longest times between two entries of a log, the earlier first if equal."""
    times = log.select(F.col(time).alias("gap_start")).where("gap_start is not null").distinct()
    gaps = neighbor(times, [], ["gap_start"], "gap_start", "gap_end", "next", rows_per_bucket=rows_per_bucket).where("gap_end is not null")
    length = F.timestamp_diff("MICROSECOND", F.col("gap_start"), F.col("gap_end"))
    longest = gaps.withColumn("length_us", length).orderBy(F.desc("length_us"), "gap_start").limit(most)
    rank = F.row_number().over(Window.orderBy(F.desc("length_us"), "gap_start"))
    return longest.select(rank.alias("gap_rank"), "gap_start", "gap_end", "length_us")


def tracking_gaps(visits_web: DataFrame, visits_app: DataFrame, most: int = 100) -> DataFrame:
    """The longest silent stretches of the site's and the app's log: likely tracking outages."""
    web = silent_stretches(visits_web, "visited_at", most).select(F.lit("visits_web").alias("source_table"), "*")
    return web.unionByName(silent_stretches(visits_app, "occurred_at", most).select(F.lit("visits_app").alias("source_table"), "*"))
