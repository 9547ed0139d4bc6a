WITH RECURSIVE alerts AS (
    SELECT * FROM typed_audit WHERE flagged AND sender_id IS NOT NULL AND receiver_id IS NOT NULL
),
links AS (
    SELECT sender_id AS a, receiver_id AS b FROM alerts
    UNION
    SELECT receiver_id, sender_id FROM alerts
),
-- Only a company without a smaller neighbour can give a ring its name.
reached AS (
    SELECT a AS company_id, a AS origin FROM links GROUP BY a HAVING a <= min(b)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = company_id WHERE origin < b
),
members AS (SELECT company_id, min(origin) AS ring_id FROM reached GROUP BY company_id),
rings AS (
    SELECT ring_id, count(*) AS ring_alerts, coalesce(sum(amount), 0) AS ring_volume
    FROM alerts JOIN members ON sender_id = company_id
    GROUP BY ring_id
)
SELECT
    company_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_companies,
    ring_alerts, ring_volume
FROM members JOIN rings USING (ring_id)
