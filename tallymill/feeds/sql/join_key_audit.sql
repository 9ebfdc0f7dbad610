WITH feed_keys (feed, id) AS (
    SELECT 'telecom_usage', user_id::VARCHAR FROM telecom_usage
    UNION ALL SELECT 'settlements', merchant_id FROM settlements
    UNION ALL SELECT 'vital_readings', patient_id FROM vital_readings
    UNION ALL SELECT 'ad_impressions', campaign_id FROM ad_impressions
), master_keys (feed, id) AS (
    SELECT 'telecom_usage', user_id::VARCHAR FROM subscriber_profiles
    UNION ALL SELECT 'settlements', merchant_id FROM merchants
    UNION ALL SELECT 'vital_readings', patient_id FROM patients
    UNION ALL SELECT 'ad_impressions', campaign_id FROM ad_campaigns
), masters AS (
    SELECT feed, id, count(*) AS copies FROM master_keys WHERE id IS NOT NULL GROUP BY ALL
), feed_side AS (
    SELECT feed,
           count(*) AS feed_rows,
           count(*) FILTER (id IS NULL) AS null_key_rows,
           count(id) FILTER (copies IS NULL) AS orphan_rows,
           coalesce(sum(copies), 0)::BIGINT AS joined_rows
    FROM feed_keys LEFT JOIN masters USING (feed, id)
    GROUP BY feed
), master_side AS (
    SELECT feed,
           count(*) FILTER (copies > 1) AS repeated_master_keys,
           count(*) FILTER (used IS NULL) AS unused_master_keys
    FROM masters LEFT JOIN (SELECT DISTINCT *, true AS used FROM feed_keys) USING (feed, id)
    GROUP BY feed
)
SELECT feed_side.*,
       coalesce(repeated_master_keys, 0) AS repeated_master_keys,
       coalesce(unused_master_keys, 0) AS unused_master_keys
FROM feed_side LEFT JOIN master_side USING (feed)
