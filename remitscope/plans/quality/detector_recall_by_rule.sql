SELECT
    CASE
        WHEN amount >= 500000 AND is_high_risk THEN 'both'
        WHEN amount >= 500000 THEN 'massive'
        WHEN is_high_risk THEN 'exotic'
        ELSE 'none'
    END AS rule_kind,
    currency_pair,
    count(*) AS total_rows,
    count(*) FILTER (is_synthetic_fraud) AS fraud_rows,
    count(*) FILTER (flagged) AS flagged_rows,
    100 * flagged_rows / total_rows AS flagged_pct,
    coalesce(sum(amount) FILTER (NOT flagged), 0) AS unflagged_volume
FROM typed_audit LEFT JOIN currency_pairs USING (currency_pair)
GROUP BY rule_kind, currency_pair
