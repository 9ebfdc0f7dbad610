WITH lists AS (
    SELECT 'channels' AS list_name, channel AS value FROM commerce_txns
    UNION SELECT 'cities', city FROM telecom_usage
    UNION SELECT 'returning_customers', customer_id FROM commerce_txns WHERE returned = 'Y'
)
SELECT list_name,
       row_number() OVER (PARTITION BY list_name ORDER BY value NULLS FIRST) AS position,
       value
FROM lists
