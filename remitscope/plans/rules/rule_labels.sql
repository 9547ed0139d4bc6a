SELECT
    arrival_seq,
    coalesce(amount >= 500000, false) AS massive_amount,
    coalesce(is_high_risk, false) AS high_risk_route,
    massive_amount OR high_risk_route AS rule_label,
    rule_label = is_synthetic_fraud AS agrees_with_label
FROM typed_payments LEFT JOIN currency_pairs USING (currency_pair)
