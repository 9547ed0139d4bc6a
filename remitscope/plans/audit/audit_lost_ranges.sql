SELECT
    lag(arrival_seq) OVER offsets + 1 AS first_missing,
    arrival_seq - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_rows,
    lag(max(batch_id)) OVER offsets AS batch_before,
    min(batch_id) AS batch_after
FROM audited_payments
GROUP BY arrival_seq
WINDOW offsets AS (ORDER BY arrival_seq)
QUALIFY missing_rows > 0
