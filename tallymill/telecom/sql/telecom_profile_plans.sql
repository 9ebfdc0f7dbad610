WITH plans (plan_id, plan_name) AS (
    VALUES ('T10', 'Sprout'), ('T20', 'Stride'), ('T30', 'Summit'), ('T40', 'Fleet')
), profiles AS (
    SELECT user_id, first_name, last_name,
           coalesce(full_name, concat_ws(' ', first_name, last_name)) AS full_name,
           plan_id, plan_name
    FROM subscriber_profiles LEFT JOIN plans USING (plan_id)
)
SELECT * FROM profiles
