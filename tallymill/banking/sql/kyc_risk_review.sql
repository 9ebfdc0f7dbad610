SELECT customer_id, trim(email, ' ') AS email, risk_score, kyc_status, city,
       try_strptime(trim(onboarding_date), '%Y-%m-%d')::DATE AS onboarding_date
FROM kyc_customers
WHERE trim(email, ' ') LIKE '_%@_%._%'
  AND email NOT LIKE '%@%@%'
  AND risk_score BETWEEN 50 AND 85
  AND kyc_status IN ('PENDING', 'REVIEW')
