SELECT
    event_date,
    currency_pair,
    count(*) AS total_rows,
    coalesce(sum(amount), 0) AS volume,
    count(*) FILTER (flagged) AS flagged_rows,
    100 * flagged_rows / total_rows AS flagged_pct,
    count(*) FILTER (cell = 'tp') AS tp,
    count(*) FILTER (cell = 'fp') AS fp,
    count(*) FILTER (cell = 'tn') AS tn,
    count(*) FILTER (cell = 'fn') AS fn
FROM typed_audit
GROUP BY event_date, currency_pair
