WITH involved AS (
    SELECT *, unnest(list_distinct([sender_id, receiver_id])) AS company_id FROM typed_audit
)
SELECT
    company_id,
    count(*) FILTER (sender_id = company_id) AS sent_rows,
    count(*) FILTER (receiver_id = company_id) AS received_rows,
    count(*) FILTER (flagged) AS alerts,
    coalesce(sum(amount) FILTER (flagged), 0) AS alert_volume,
    count(DISTINCT if(sender_id = company_id, receiver_id, sender_id))
        FILTER (flagged AND sender_id != receiver_id) AS alert_companies,
    rank() OVER (ORDER BY alerts DESC) AS risk_rank
FROM involved
GROUP BY company_id
