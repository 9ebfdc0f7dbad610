WITH riskiest AS (
    SELECT city, avg(risk_score) AS score
    FROM kyc_customers
    WHERE city IS NOT NULL AND risk_score IS NOT NULL
    GROUP BY city
    ORDER BY score DESC, city
    LIMIT 1
)
SELECT min(risk_score) AS min_score,
       max(risk_score) AS max_score,
       avg(risk_score) AS avg_score,
       count(risk_score) AS total_customers,
       coalesce((SELECT city FROM riskiest), '') AS top_city,
       coalesce((SELECT score FROM riskiest), 0) AS top_city_avg_score
FROM kyc_customers
