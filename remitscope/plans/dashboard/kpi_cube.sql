SELECT
    grouping(currency_pair) = 0 AS by_pair,
    grouping(merchant_category) = 0 AS by_category,
    grouping(event_date) = 0 AS by_date,
    currency_pair,
    merchant_category,
    event_date,
    count(*) AS total_rows,
    coalesce(sum(amount), 0) AS volume,
    count(*) FILTER (flagged) AS flagged_rows,
    100 * flagged_rows / total_rows AS flagged_pct,
    10 * flagged_rows > total_rows AS alarm
FROM typed_audit
GROUP BY CUBE (currency_pair, merchant_category, event_date)
HAVING total_rows > 0
