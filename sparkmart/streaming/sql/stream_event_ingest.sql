SELECT
    try_strptime(event_date, '%Y%m%d')::DATE AS event_date,
    event_name,
    count(*) AS events,
    events - count(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value)
        AS events_without_session,
    count(*) FILTER (received_timestamp - event_timestamp > 3600 * 1000000::BIGINT) AS late_events,
    ifnull(sum(len(items)), 0)::BIGINT AS item_lines,
    make_timestamp(max(event_timestamp)) AS last_event_ts
FROM shop_events
WHERE regexp_full_match(event_date, '[0-9]{8}')
    AND try_strptime(event_date, '%Y%m%d') BETWEEN DATE '2020-11-01' AND DATE '2021-01-31'
GROUP BY 1, 2
