WITH priced AS (
    SELECT *, quantity * unit_price * (1 - discount_rate) AS net FROM commerce_txns
)
(SELECT 'top_customers' AS section, customer_id AS label, sum(net) AS value
 FROM priced GROUP BY ALL ORDER BY 3 DESC, 2 NULLS FIRST LIMIT 5)
UNION ALL
SELECT 'category_revenue', category, sum(net) FROM priced GROUP BY ALL
UNION ALL
(SELECT 'top_category', category, sum(net)
 FROM priced GROUP BY ALL ORDER BY 3 DESC, 2 NULLS FIRST LIMIT 1)
UNION ALL
SELECT 'channel_discount', channel, avg(discount_rate) FROM priced GROUP BY ALL
UNION ALL
SELECT 'daily_revenue', try_strptime(trim(order_date), '%Y-%m-%d')::DATE::VARCHAR, sum(net)
FROM priced GROUP BY ALL
UNION ALL
SELECT 'return_rate', category, count(*) FILTER (returned = 'Y') / count(*) FROM priced GROUP BY ALL
UNION ALL
(SELECT 'best_product', product_id, sum(quantity)::DOUBLE
 FROM priced GROUP BY ALL ORDER BY 3 DESC, 2 NULLS FIRST LIMIT 1)
UNION ALL
SELECT 'late_deliveries', NULL, count(*)::DOUBLE
FROM priced
WHERE try_strptime(trim(delivery_date), '%Y-%m-%d')::DATE
    - try_strptime(trim(ship_date), '%Y-%m-%d')::DATE > 5
