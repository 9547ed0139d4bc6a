WITH labelled AS (
    SELECT amount, is_synthetic_fraud AS fraud, coalesce(is_high_risk, false) AS risky
    FROM typed_payments LEFT JOIN currency_pairs USING (currency_pair)
    WHERE is_synthetic_fraud IS NOT NULL
),
flagged AS (
    SELECT DISTINCT
        amount AS amount_limit,
        (SELECT count(*) FROM labelled WHERE fraud AND risky)
            + (sum((fraud AND NOT risky)::INTEGER) OVER at_least)::BIGINT AS tp,
        (SELECT count(*) FROM labelled WHERE NOT fraud AND risky)
            + (sum((NOT fraud AND NOT risky)::INTEGER) OVER at_least)::BIGINT AS fp
    FROM labelled
    WHERE amount IS NOT NULL
    WINDOW at_least AS (ORDER BY amount DESC)
)
SELECT
    *,
    (SELECT count(*) FROM labelled WHERE NOT fraud) - fp AS tn,
    (SELECT count(*) FROM labelled WHERE fraud) - tp AS fn,
    tp / (tp + fp) AS precision_rate,
    tp / (SELECT nullif(count(*), 0) FROM labelled WHERE fraud) AS recall_rate
FROM flagged
