SELECT
    sender_id,
    receiver_id,
    count(*) AS total_rows,
    count(*) FILTER (is_high_risk) AS risky_rows,
    coalesce(sum(amount) FILTER (is_high_risk), 0) AS risky_volume,
    count(*) FILTER (is_high_risk AND NOT flagged) AS unflagged_rows,
    string_agg(DISTINCT currency_pair, ',' ORDER BY currency_pair) FILTER (is_high_risk)
        AS risky_pairs,
    min(event_time) FILTER (is_high_risk) AS first_time,
    max(event_time) FILTER (is_high_risk) AS last_time
FROM typed_audit LEFT JOIN currency_pairs USING (currency_pair)
WHERE sender_id IS NOT NULL AND receiver_id IS NOT NULL
GROUP BY sender_id, receiver_id
HAVING risky_rows > 0
