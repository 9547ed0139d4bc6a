SELECT
    event_time, amount, if(flagged, 'Fraude', 'Normal') AS verdict_class,
    transaction_id, sender_id, currency_pair
FROM typed_audit
