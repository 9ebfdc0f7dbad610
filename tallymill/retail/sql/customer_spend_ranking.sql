WITH spend AS (
    SELECT customer_id, count(*) AS order_count,
           round(sum((quantity * unit_price * (1 - discount_rate))::DECIMAL(38, 8)), 4) AS total
    FROM commerce_txns
    GROUP BY customer_id
)
SELECT customer_id, order_count, total::DOUBLE AS total_spend,
       rank() OVER (ORDER BY total DESC) AS spend_rank
FROM spend
