WITH edges AS (
    SELECT [amounts[(k * len(amounts) + 9) // 10] FOR k IN range(1, 10)] AS deciles
    FROM (SELECT list(amount ORDER BY amount) AS amounts FROM typed_audit WHERE amount IS NOT NULL)
),
binned AS (
    SELECT *, len(list_filter(deciles, lambda edge: edge < amount)) AS bin
    FROM (
        SELECT true AS in_baseline, NULL AS event_date, amount, (FROM edges) AS deciles
        FROM typed_audit
        UNION ALL
        SELECT false, event_date, amount, (FROM edges) FROM typed_payments
    )
    WHERE amount IS NOT NULL
),
shares AS (
    SELECT *, (coalesce(counts[bin], 0) + 0.5) / (amounts + 5) AS share
    FROM (
        SELECT *, unnest(range(10)) AS bin
        FROM (
            SELECT in_baseline, event_date, histogram(bin) AS counts, count(*) AS amounts
            FROM binned
            GROUP BY ALL
        )
    )
),
indexes AS (
    SELECT day.event_date AS psi_date, sum((day.share - base.share) * ln(day.share / base.share)) psi
    FROM shares AS day JOIN shares AS base USING (bin)
    WHERE base.in_baseline AND NOT day.in_baseline
    GROUP BY ALL
)
SELECT
    event_date,
    count(*) AS total_rows,
    max(psi) AS amount_psi,
    count(*) FILTER (currency_pair IS NOT NULL AND known IS NULL) AS unseen_pair_rows
FROM typed_payments
LEFT JOIN indexes ON event_date IS NOT DISTINCT FROM psi_date
LEFT JOIN (SELECT DISTINCT currency_pair, true AS known FROM audited_payments) USING (currency_pair)
GROUP BY event_date
