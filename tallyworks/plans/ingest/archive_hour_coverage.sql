WITH lines AS (
    SELECT *, try_strptime(file_name, '%Y-%m-%d-%-H.json.gz') AS file_hour
    FROM ({{parsed_archive_lines}})
    WHERE regexp_full_match(file_name, '\d{4}-\d\d-\d\d-(1?\d|2[0-3])\.json\.gz')
), hours AS (
    SELECT unnest(generate_series(min(file_hour), max(file_hour), INTERVAL 1 HOUR)) AS file_hour
    FROM lines
)
SELECT file_hour, count(line_id) AS line_count, count(reason) AS malformed,
       count(*) FILTER (event_type = 'PushEvent') AS pushes,
       count(*) FILTER (created_at < file_hour) AS late_events
FROM hours LEFT JOIN lines USING (file_hour)
GROUP BY file_hour
