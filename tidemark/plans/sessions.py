"""Visit sessions: what customers do on the site and in the app, split by periods of inactivity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.web import url_host
from tidemark.operators.asof import as_of_join
from tidemark.operators.periods import sessions

# Minutes of inactivity after which the next view starts a new session.
SESSION_GAP_MINUTES = 30


def sessionize(visits_web: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """``(customer_id, session_start, session_end, views, landing_host)`` per session.

    Logged-in views count once per ``visit_id``; a view more than ``gap_minutes`` after
    the previous one starts a session.  The landing host is the lower-cased host of the
    session's first view, by time and then ``visit_id``.
    """
    views = (
        visits_web.where(F.col("customer_id").isNotNull())
        .select("customer_id", "visit_id", "visited_at", F.lower(url_host("page_url")).alias("host"))
        .dropDuplicates(["visit_id"])
    )
    measures = {"views": (F.count(F.lit(1)), F.sum), "landing": (F.min(F.struct("visited_at", "visit_id", "host")), F.min)}
    found = sessions(views, ["customer_id"], "visited_at", gap_minutes, measures)
    return found.select("customer_id", "session_start", "session_end", "views", F.col("landing.host").alias("landing_host"))


def app_sessions(visits_web: DataFrame, visits_app: DataFrame, app_logins: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """``(customer_id, session_start, session_end, web_views, app_events)`` of sessions across site and app.

    An app event without a customer belongs to the one who last logged in on its device, at
    that time or before; of logins at the same time, the greatest ``login_id`` counts.  Views
    and events that belong to no customer are left out, and re-delivered rows count once.
    """
    views = visits_web.where(F.col("customer_id").isNotNull()).select("customer_id", "visit_id", F.col("visited_at").alias("at")).distinct()
    events = visits_app.select("customer_id", "event_id", "device_id", F.col("occurred_at").alias("at")).distinct()
    logins = app_logins.select("login_id", "device_id", "customer_id", "logged_in_at").distinct()
    anonymous = events.where(F.col("customer_id").isNull()).drop("customer_id")
    tied = as_of_join(anonymous, logins, ["device_id"], "at", "logged_in_at", ["customer_id"], ["login_id"])
    in_app = events.unionByName(tied).where(F.col("customer_id").isNotNull())
    both = views.select("customer_id", "at", F.lit(True).alias("web")).unionAll(in_app.select("customer_id", "at", F.lit(False)))
    measures = {"web_views": (F.count_if("web"), F.sum), "app_events": (F.count_if(~F.col("web")), F.sum)}
    return sessions(both, ["customer_id"], "at", gap_minutes, measures)
