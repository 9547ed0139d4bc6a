WITH RECURSIVE clipping AS (
    SELECT currency_pair, count(*) AS amount_rows, list(amount) AS kept, 0 AS rounds
    FROM typed_payments
    WHERE amount IS NOT NULL
    GROUP BY currency_pair
    UNION ALL
    SELECT currency_pair, amount_rows, staying, rounds + 1
    FROM (
        SELECT *, list_filter(kept, lambda amount: abs(amount - centre) <= reach) AS staying
        FROM (
            SELECT *, list_avg(kept) AS centre, 3.000000000003 * list_stddev_pop(kept) AS reach
            FROM clipping
            WHERE rounds < 20 AND list_min(kept) < list_max(kept)
        )
    )
    WHERE len(staying) < len(kept)
)
SELECT
    currency_pair,
    amount_rows,
    len(kept) AS kept_rows,
    rounds,
    list_avg(kept) AS kept_mean,
    if(list_min(kept) = list_max(kept), 0, list_stddev_pop(kept)) AS kept_sd,
    list_max(kept) AS kept_max
FROM clipping
QUALIFY rounds = max(rounds) OVER (PARTITION BY currency_pair)
