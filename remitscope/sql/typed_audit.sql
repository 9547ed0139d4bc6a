-- Audit rows with missing amounts as null, their event time, and their confusion matrix cell.
SELECT
    * REPLACE (CASE WHEN isfinite(amount) THEN amount END AS amount),
    instant(tx_timestamp) AS event_time,
    event_time::DATE AS event_date,
    coalesce(prediction_ml = -1, false) AS flagged,
    CASE
        WHEN prediction_ml = -1 AND is_synthetic_fraud THEN 'tp'
        WHEN prediction_ml = -1 AND NOT is_synthetic_fraud THEN 'fp'
        WHEN prediction_ml = 1 AND NOT is_synthetic_fraud THEN 'tn'
        WHEN prediction_ml = 1 AND is_synthetic_fraud THEN 'fn'
    END AS cell
FROM audited_payments
