WITH leaders AS (
    SELECT category AS leader
    FROM filed_activity
    WHERE shown
    GROUP BY 1
    ORDER BY count(*) FILTER (clicked) DESC, count(*) DESC, 1
    LIMIT 6
)
SELECT
    impression_date AS activity_date,
    ifnull(leader, 'Other') AS category,
    count(*) AS times_shown,
    count(*) FILTER (clicked) AS clicks,
    clicks / times_shown AS click_through_rate,
    count(DISTINCT user_id) AS readers
FROM filed_activity LEFT JOIN leaders ON leader = category
WHERE shown
GROUP BY 1, 2
