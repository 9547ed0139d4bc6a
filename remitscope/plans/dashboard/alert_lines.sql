SELECT DISTINCT
    arrival_seq,
    format(
        'TX: {} | Envío: {} | Monto: {} | Par: {}',
        coalesce(left(transaction_id, 8), 'None'),
        coalesce(sender_id, 'None'),
        coalesce(format('{:>9}', format('{:,.2f}', amount)), 'None'),
        coalesce(currency_pair, 'None')
    ) AS line
FROM typed_audit
WHERE flagged
