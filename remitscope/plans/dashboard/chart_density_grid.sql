SELECT
    date_trunc('hour', event_time) AS hour_start,
    if(amount < 1, 0, length(format('{:.0f}', floor(amount))))::INTEGER AS amount_band,
    if(flagged, 'Fraude', 'Normal') AS verdict_class,
    count(*) AS points,
    min(amount) AS min_amount,
    max(amount) AS max_amount
FROM typed_audit
GROUP BY ALL
