WITH spread AS (
    SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM typed_audit WHERE event_time IS NOT NULL
)
SELECT
    time_bucket(INTERVAL 15 MINUTES, event_time) - to_minutes(minutes_back) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS total_rows,
    coalesce(sum(amount), 0) AS volume,
    count(*) FILTER (flagged) AS flagged_rows,
    100 * flagged_rows / total_rows AS flagged_pct,
    10 * flagged_rows > total_rows AS alarm
FROM spread
GROUP BY window_start
