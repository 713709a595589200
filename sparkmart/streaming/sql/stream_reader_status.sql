SELECT user_id, last_impression_ts, last_click_ts, active_days, clicks, engagement_status
FROM reader_disengagement
