SELECT settlement_id, merchant_id, gross_amount,
       coalesce(settlement_status, 'Pending') AS payment_status,
       try_strptime(trim(settlement_ts), '%Y-%m-%d %H:%M:%S')::DATE AS payment_date,
       year(payment_date)::INTEGER AS payment_year,
       month(payment_date)::INTEGER AS payment_month
FROM settlements
WHERE settlement_id IS NOT NULL AND merchant_id IS NOT NULL AND NOT isnan(gross_amount)
