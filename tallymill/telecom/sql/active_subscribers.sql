SELECT user_id, full_name, plan_id
FROM subscriber_profiles
WHERE user_id IN (SELECT user_id FROM telecom_usage)
