WITH hours AS (
    SELECT
        date_trunc('hour', event_time) AS hour,
        count(*) AS payments,
        count(*) FILTER (flagged) AS alerts,
        coalesce(sum(amount) FILTER (flagged), 0) AS alert_volume
    FROM typed_audit
    WHERE event_time IS NOT NULL
    GROUP BY hour
    HAVING 10 * alerts > payments
)
SELECT
    min(hour) AS episode_start,
    max(hour) + INTERVAL 1 HOUR AS episode_end,
    count(*) AS alarm_hours,
    sum(payments)::BIGINT AS total_rows,
    sum(alerts)::BIGINT AS flagged_rows,
    sum(alert_volume) AS flagged_volume,
    max(100 * alerts / payments) AS peak_pct
FROM (SELECT *, hour - to_hours(row_number() OVER (ORDER BY hour)) AS episode FROM hours)
GROUP BY episode
