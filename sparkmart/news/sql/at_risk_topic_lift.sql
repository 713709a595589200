WITH baseline AS (
    SELECT category
    FROM filed_activity JOIN reader_disengagement USING (user_id)
    WHERE clicked AND engagement_status = 'Engaged'
),
at_risk AS (
    SELECT
        engagement_status,
        ifnull(category, '(unknown)') AS category,
        count(*) AS read_count,
        count(DISTINCT user_id) AS readers,
        count(*) / sum(count(*)) OVER (PARTITION BY engagement_status) AS read_share
    FROM pre_disengagement_reads
    GROUP BY 1, 2
),
compared AS (
    SELECT *, (SELECT avg((b.category = r.category)::INT) FROM baseline b) AS engaged_share
    FROM at_risk r
)
SELECT *, read_share / nullif(engaged_share, 0) AS lift FROM compared
