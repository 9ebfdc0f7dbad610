SELECT category, product_id,
       sum(quantity)::BIGINT AS total_qty,
       count(*) FILTER (returned = 'Y') / count(*) AS return_rate,
       dense_rank() OVER (PARTITION BY category ORDER BY total_qty DESC)::INTEGER AS product_rank
FROM commerce_txns
WHERE product_id IS NOT NULL AND quantity IS NOT NULL
GROUP BY category, product_id
QUALIFY product_rank <= 3
