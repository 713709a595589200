SELECT
    impression_key, user_id, impression_ts, impression_date,
    string_split(token, '-')[1] AS news_id,
    string_split(token, '-')[2] = '1' AS clicked
FROM (SELECT *, unnest(regexp_extract_all(impressions, '[^ ]+')) AS token FROM news_impressions)
