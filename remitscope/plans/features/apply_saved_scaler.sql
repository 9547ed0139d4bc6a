WITH vocabulary AS (
    SELECT currency_pair, (row_number() OVER (ORDER BY currency_pair) - 1)::INTEGER AS code
    FROM payments
    WHERE currency_pair IS NOT NULL
    GROUP BY currency_pair
),
archive AS (
    SELECT amount_filled AS x, coalesce(code, -1) AS y
    FROM typed_payments LEFT JOIN vocabulary USING (currency_pair)
)
SELECT
    msg_offset,
    coalesce(amount, 0) AS amount_filled,
    coalesce(code, -1) AS pair_code,
    currency_pair IS NOT NULL AND code IS NULL AS unseen_pair,
    (amount_filled - (SELECT avg(x) FROM archive))
        / (SELECT if(min(x) = max(x), 1, stddev_pop(x)) FROM archive) AS amount_z,
    (pair_code - (SELECT avg(y) FROM archive))
        / (SELECT if(min(y) = max(y), 1, stddev_pop(y)) FROM archive) AS pair_z
FROM typed_messages LEFT JOIN vocabulary USING (currency_pair)
