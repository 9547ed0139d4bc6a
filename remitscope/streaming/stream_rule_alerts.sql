SELECT
    msg_offset,
    CASE
        WHEN amount >= 500000 AND is_high_risk THEN 'both'
        WHEN amount >= 500000 THEN 'massive'
        ELSE 'exotic'
    END AS rule_kind,
    event_time, transaction_id, sender_id, amount, currency_pair
FROM typed_messages LEFT JOIN currency_pairs USING (currency_pair)
WHERE amount >= 500000 OR is_high_risk
