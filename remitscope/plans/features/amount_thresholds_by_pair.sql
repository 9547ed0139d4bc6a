WITH sorted AS (
    SELECT currency_pair, count(*) AS n, list(amount ORDER BY amount) AS amounts
    FROM typed_payments
    WHERE amount IS NOT NULL
    GROUP BY currency_pair
),
cut_offs AS (
    SELECT
        currency_pair AS pair,
        list_median(amounts) AS median_amount,
        (n - 1) * 95 AS place,
        amounts[place // 100 + 1] AS below,
        below + (amounts[(place + 99) // 100 + 1] - below) * (place % 100 / 100) AS threshold
    FROM sorted
)
SELECT
    currency_pair,
    count(*) AS amount_rows,
    median_amount,
    threshold,
    count(*) FILTER (amount > threshold) AS rows_above,
    count(*) FILTER (amount > threshold AND is_synthetic_fraud) AS fraud_above
FROM typed_payments JOIN cut_offs ON currency_pair IS NOT DISTINCT FROM pair
WHERE amount IS NOT NULL
GROUP BY ALL
