SELECT discards.record_id, correction_id, field_name,
    (epoch_us(corrected_at) - epoch_us(received_at)) // 1000000 AS delay_seconds
FROM (FROM (${checked_records}) WHERE outcome = 'ko') AS discards
LEFT JOIN (SELECT DISTINCT * FROM policy_corrections) AS corrections
    ON corrections.record_id = discards.record_id
   AND corrected_at BETWEEN received_at AND received_at + INTERVAL 336 HOUR
