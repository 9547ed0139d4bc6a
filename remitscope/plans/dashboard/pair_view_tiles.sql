WITH totals AS (
    SELECT
        count(*) AS total_rows,
        count(*) FILTER (flagged) AS flagged_rows,
        coalesce(sum(replace(format('{:.2f}', amount), '.', '')::HUGEINT), 0) AS cents
    FROM typed_audit
    WHERE currency_pair = 'EUR/USD'
)
SELECT
    'EUR/USD' AS choice,
    format('{:,}', total_rows) AS total_text,
    format('${}{:,}.{:02d}', if(cents < 0, '-', ''), abs(cents) // 100, abs(cents) % 100)
        AS volume_text,
    format('{:.2f}%', round_even(10000 * flagged_rows / nullif(total_rows, 0), 0) / 100)
        AS rate_text,
    10 * flagged_rows > total_rows AS alarm
FROM totals
