WITH times AS (
  SELECT DISTINCT 'visits_web' AS source_table, visited_at AS moment FROM visits_web
  UNION ALL
  SELECT DISTINCT 'visits_app', occurred_at FROM visits_app
),
gaps AS (
  SELECT source_table, moment AS gap_start, lead(moment) OVER (PARTITION BY source_table ORDER BY moment) AS gap_end FROM times
),
ranked AS (
  SELECT source_table, row_number() OVER (PARTITION BY source_table ORDER BY gap_end - gap_start DESC, gap_start)::INT AS gap_rank,
    gap_start, gap_end, date_diff('microsecond', gap_start, gap_end) AS length_us
  FROM gaps WHERE gap_end IS NOT NULL
)
SELECT * FROM ranked WHERE gap_rank <= 100
