WITH totals AS (
    SELECT merchant_id,
           concat_ws(' - ', merchant_name, coalesce(city, 'Unknown')) AS merchant_label,
           sum(gross_amount::DECIMAL(18, 2) - fee_amount::DECIMAL(18, 2)) AS net,
           count(settlement_id) AS settlement_count
    FROM settlements JOIN merchants USING (merchant_id)
    WHERE settlement_status = 'SUCCESS'
    GROUP BY ALL
)
SELECT merchant_id, merchant_label, net::DOUBLE AS total_net_amount, settlement_count,
       rank() OVER (ORDER BY net DESC) AS settlement_rank
FROM totals
