SELECT merchant_id, merchant_name, city
FROM merchants
WHERE NOT EXISTS (
    SELECT 1 FROM settlements
    WHERE settlements.merchant_id = merchants.merchant_id AND settlement_status = 'SUCCESS'
)
