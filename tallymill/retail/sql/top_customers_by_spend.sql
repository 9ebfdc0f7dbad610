SELECT customer_id, sum(quantity * unit_price * (1 - discount_rate)) AS total_spend
FROM commerce_txns
GROUP BY customer_id
ORDER BY total_spend DESC, customer_id NULLS FIRST
LIMIT 5
