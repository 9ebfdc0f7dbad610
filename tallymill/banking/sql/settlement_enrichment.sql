SELECT settlement_id, merchant_id,
       try_strptime(trim(settlement_ts), '%Y-%m-%d %H:%M:%S') AS settlement_ts,
       settlement_status,
       coalesce(city, 'Unknown') AS city,
       try_cast(trunc(try_cast(risk_score AS DOUBLE)) AS INTEGER) AS risk_score,
       concat_ws(' - ', merchant_name, coalesce(city, 'Unknown')) AS merchant_label,
       gross_amount - fee_amount AS net_amount
FROM settlements JOIN merchants USING (merchant_id)
