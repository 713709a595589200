WITH earlier AS (SELECT * FROM rfm_states WHERE as_of = DATE '2020-12-31')
SELECT
    ifnull(earlier.rfm_segment, '(new)') AS from_segment,
    later.rfm_segment AS to_segment,
    count(*) AS shoppers,
    count(*) FILTER (later.is_churned > earlier.is_churned) AS newly_churned,
    count(*) FILTER (later.is_churned < earlier.is_churned) AS reactivated
FROM user_rfm_churn later LEFT JOIN earlier USING (user_pseudo_id)
GROUP BY 1, 2
