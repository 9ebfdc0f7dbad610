WITH trimmed AS (SELECT customer_id, trim(email, ' ') AS email FROM kyc_customers)
SELECT *,
       (email LIKE '_%@_%._%' AND email NOT LIKE '%@%@%') IS TRUE AS valid_default,
       (email LIKE '_%@_%' AND email NOT LIKE '%@%@%') IS TRUE AS valid_loose,
       regexp_full_match(email, '[[:alnum:]._%+-]+@[[:alnum:].-]+\.[[:alpha:]]{2,}') IS TRUE
           AS valid_strict
FROM trimmed
