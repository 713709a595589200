WITH RECURSIVE sign_ins AS (
    SELECT DISTINCT user_pseudo_id AS device, user_id AS account
    FROM shop_events_flat
    WHERE user_id NOT IN ('', '(not set)', '<Other>', '(data deleted)')
),
reach(user_pseudo_id, device) AS (
    SELECT user_pseudo_id, user_pseudo_id FROM shop_events_flat
    UNION
    SELECT user_pseudo_id, other.device
    FROM reach
    JOIN sign_ins own ON own.device = reach.device
    JOIN sign_ins other ON other.account = own.account
)
SELECT
    user_pseudo_id,
    min(device) AS identity_id,
    count(DISTINCT device) AS devices,
    count(DISTINCT account) AS accounts
FROM reach LEFT JOIN sign_ins USING (device)
GROUP BY 1
