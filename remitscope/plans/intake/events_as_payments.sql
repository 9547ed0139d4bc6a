WITH keyed AS (
    SELECT
        *,
        CASE WHEN try(json_type(props, '$.k')) IN ('BIGINT', 'UBIGINT')
            THEN try((props ->> '$.k')::BIGINT)
        END AS k
    FROM events
)
SELECT
    'TX-' || event_id AS transaction_id,
    'CMP-' || (10000 + user_id::HUGEINT) AS sender_id,
    'CMP-' || (10000 + ((7 * user_id::HUGEINT + event_id) % 90000 + 90000) % 90000) AS receiver_id,
    CASE WHEN isfinite(value * 1000) THEN round(value * 1000, 2) END AS amount,
    CASE WHEN k >= 97
        THEN ['USD/RUB', 'EUR/TRY', 'USD/VEF', 'EUR/ARS'][(event_id % 4 + 4) % 4 + 1]
        ELSE ['EUR/USD', 'GBP/EUR', 'USD/JPY', 'EUR/GBP', 'AUD/USD', 'USD/CAD'][(k % 6 + 6) % 6 + 1]
    END AS currency_pair,
    event_type AS merchant_category,
    strftime(ts, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS tx_timestamp,
    coalesce(amount >= 200000 OR k >= 97, false) AS is_synthetic_fraud
FROM keyed
