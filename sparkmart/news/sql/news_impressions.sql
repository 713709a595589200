SELECT
    split || '-' || impression_id AS impression_key,
    split,
    user_id,
    try_strptime(upper(trim(time, ' ')), '%m/%d/%Y %I:%M:%S %p') AS impression_ts,
    impression_ts::DATE AS impression_date,
    nullif(history, '') AS history,
    impressions
FROM raw_behaviors
WHERE user_id <> ''
    AND regexp_full_match(time, ' *\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [AaPp][Mm] *')
    AND year(impression_ts) > 0
