WITH RECURSIVE holders AS (
    SELECT DISTINCT customer_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS address
    FROM kyc_customers
    WHERE customer_id IS NOT NULL AND address LIKE '_%@_%._%' AND address NOT LIKE '%@%@%'
), reached (customer_id, origin) AS (
    SELECT DISTINCT customer_id, customer_id FROM kyc_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT holders.customer_id, origin
    FROM (SELECT address, min(origin) AS origin FROM reached NATURAL JOIN holders GROUP BY address)
    JOIN holders USING (address)
    WHERE origin < holders.customer_id
), members AS (
    SELECT customer_id, min(origin) AS group_id, max(risk_score) AS risk
    FROM reached JOIN kyc_customers USING (customer_id)
    GROUP BY customer_id
)
SELECT customer_id, group_id,
       count(*) OVER (PARTITION BY group_id) AS group_size,
       max(risk) OVER (PARTITION BY group_id) AS group_max_risk
FROM members
