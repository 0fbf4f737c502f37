-- Page views loaded before they happened or with a negative duration.
SELECT * FROM visits_web WHERE NOT (_loaded_at >= visited_at AND duration_ms >= 0)
