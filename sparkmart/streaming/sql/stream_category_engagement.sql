SELECT
    date_trunc('hour', impression_ts) AS hour_start,
    category,
    count(*) AS times_shown,
    count(*) FILTER (clicked) AS clicks,
    clicks / times_shown AS click_through_rate
FROM filed_activity
WHERE shown
GROUP BY 1, 2
