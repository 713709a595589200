SELECT
    split, file_name, line_no,
    if(line IN ('', chr(13)), 0, len(string_split(line, chr(9)))) AS fields,
    if(file_name = 'news.tsv', 8, 5)::BIGINT AS expected_fields,
    if(fields = 0, 'empty', if(fields < expected_fields, 'short', 'too_many')) AS problem,
    fields > expected_fields AS is_error
FROM tsv_lines
WHERE split IN ('train', 'dev')
    AND file_name IN ('news.tsv', 'behaviors.tsv')
    AND fields <> expected_fields
