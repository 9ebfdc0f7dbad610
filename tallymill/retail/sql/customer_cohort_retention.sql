WITH dated AS (
    SELECT customer_id, quantity * unit_price * (1 - discount_rate) AS net,
           date_trunc('month', try_strptime(trim(order_date), '%Y-%m-%d'))::DATE AS order_month
    FROM commerce_txns
    WHERE customer_id IS NOT NULL AND order_month IS NOT NULL
), cohorts AS (
    SELECT customer_id, min(order_month) AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM dated
    GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INTEGER AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention_rate, sum(net) AS revenue
FROM dated JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
