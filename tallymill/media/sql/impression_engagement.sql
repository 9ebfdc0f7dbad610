SELECT impression_id, campaign_id, campaign_name,
       try_strptime(trim(impression_ts), '%Y-%m-%d %H:%M:%S') AS impression_ts,
       if(ad_length_seconds > 0, watched_seconds / ad_length_seconds * 100, 0) AS watch_pct,
       CASE WHEN watch_pct >= 80 THEN 'High'
            WHEN watch_pct >= 40 THEN 'Medium'
            ELSE 'Low' END AS engagement_band
FROM ad_impressions JOIN ad_campaigns USING (campaign_id)
