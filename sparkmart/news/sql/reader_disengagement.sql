WITH timed AS (
    SELECT
        *,
        date_sub('hour', impression_ts, (SELECT max(impression_ts) FROM news_impressions)) AS age
    FROM impression_items
)
SELECT
    user_id,
    min(impression_ts) AS first_impression_ts,
    max(impression_ts) AS last_impression_ts,
    max(impression_ts) FILTER (clicked) AS last_click_ts,
    count(DISTINCT impression_date) AS active_days,
    count(DISTINCT impression_key) AS impressions,
    count(*) FILTER (clicked) AS clicks,
    min(age) AS hours_since_last_impression,
    min(age) FILTER (clicked) AS hours_since_last_click,
    CASE
        WHEN active_days = 1 THEN 'Insufficient history'
        WHEN bool_or(age <= 48 AND clicked) THEN 'Engaged'
        WHEN bool_or(age <= 48) THEN 'Passive'
        ELSE 'Disengaged'
    END AS engagement_status
FROM timed
GROUP BY 1
