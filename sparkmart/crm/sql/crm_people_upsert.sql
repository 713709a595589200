WITH sent AS (SELECT * FROM sent_records WHERE applies AND object_name IN ('Contact', 'Lead'))
SELECT
    record_id,
    ifnull(held.object_name, sent.object_name) AS object_name,
    ifnull(held.user_pseudo_id, sent.user_pseudo_id) AS user_pseudo_id,
    ifnull(sent.last_name, held.last_name) AS last_name,
    ifnull(sent.last_seen_date, held.last_seen_date) AS last_seen_date,
    ifnull(sent.sessions, held.sessions) AS sessions,
    ifnull(sent.lifetime_revenue, held.lifetime_revenue) AS lifetime_revenue,
    ifnull(sent.rfm_segment, held.rfm_segment) AS rfm_segment,
    ifnull(sent.next_best_category, held.next_best_category) AS next_best_category,
    owner_team,
    if(record_id IS NULL, 'inserted', if(applies, 'updated', 'kept')) AS action
FROM org_people held
FULL JOIN sent ON sent.object_name = held.object_name AND match_key[1] = lower(held.user_pseudo_id)
