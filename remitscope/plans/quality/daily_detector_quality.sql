WITH days AS (
    SELECT
        event_date,
        count(*) AS total_rows,
        count(*) FILTER (cell = 'tp') AS tp,
        count(*) FILTER (cell = 'fp') AS fp,
        count(*) FILTER (cell = 'tn') AS tn,
        count(*) FILTER (cell = 'fn') AS fn
    FROM typed_audit
    GROUP BY event_date
)
SELECT
    *,
    tp / nullif(tp + fp, 0) AS precision_rate,
    tp / nullif(tp + fn, 0) AS recall_rate,
    if(event_date IS NULL, NULL, sum(tp) OVER week / nullif(sum(tp + fp) OVER week, 0))
        AS precision_7d,
    if(event_date IS NULL, NULL, sum(tp) OVER week / nullif(sum(tp + fn) OVER week, 0))
        AS recall_7d
FROM days
WINDOW week AS (ORDER BY event_date RANGE INTERVAL 6 DAYS PRECEDING)
