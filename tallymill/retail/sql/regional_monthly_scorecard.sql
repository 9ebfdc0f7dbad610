WITH typed AS (
    SELECT *,
           try_strptime(trim(order_date), '%Y-%m-%d')::DATE AS ordered,
           try_strptime(trim(delivery_date), '%Y-%m-%d')::DATE
               - try_strptime(trim(ship_date), '%Y-%m-%d')::DATE AS in_transit
    FROM commerce_txns
)
SELECT region,
       date_trunc('month', ordered)::DATE AS order_month,
       count(*) AS order_count,
       count(DISTINCT customer_id) AS customer_count,
       sum(quantity * unit_price * (1 - discount_rate)) AS revenue,
       count(*) FILTER (returned = 'Y') / count(*) AS return_rate,
       count(*) FILTER (in_transit <= 5) / nullif(count(in_transit), 0) AS on_time_rate
FROM typed
GROUP BY ALL
