SELECT
    grouping(currency_pair) = 1 AS all_pairs,
    currency_pair,
    count(*) AS total_rows,
    coalesce(sum(amount), 0) AS volume,
    count(*) FILTER (flagged) AS flagged_rows,
    100 * flagged_rows / nullif(total_rows, 0) AS flagged_pct,
    10 * flagged_rows > total_rows AS alarm,
    count(*) FILTER (cell = 'tp') AS tp,
    count(*) FILTER (cell = 'fp') AS fp,
    count(*) FILTER (cell = 'tn') AS tn,
    count(*) FILTER (cell = 'fn') AS fn
FROM typed_audit
GROUP BY ROLLUP (currency_pair)
HAVING all_pairs OR currency_pair IS NOT NULL
