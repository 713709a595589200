WITH sections AS (
    SELECT 'engagement' AS section, * FROM reader_engagement_trend
    UNION ALL BY NAME
    SELECT 'status' AS section, * FROM reader_disengagement
    UNION ALL BY NAME
    SELECT
        'topic_drift' AS section, *,
        rank() OVER (PARTITION BY user_id ORDER BY share_change, category) AS row_no
    FROM topic_drift
    UNION ALL BY NAME
    SELECT 'recent_reads' AS section, *, read_rank AS row_no FROM pre_disengagement_reads
),
checked AS (SELECT *, regexp_full_match(reader_id, 'U[0-9]{1,12}') AS valid FROM profile_requests)
SELECT
    request_id, reader_id,
    ifnull(section, if(valid, 'unknown_reader', 'invalid_id')) AS section,
    ifnull(row_no, 1) AS row_no,
    active_days, impressions, clicks, click_through_rate, latest_trend, engagement_status,
    hours_since_last_click, category, share_change, direction, drift_score, title, source
FROM checked LEFT JOIN sections ON user_id = if(valid, reader_id, NULL)
