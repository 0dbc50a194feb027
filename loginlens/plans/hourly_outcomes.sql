-- Failures, successes and distinct sources per host and UTC hour.
WITH ev AS (SELECT DISTINCT ON (source_file, line_number) * FROM auth_events)
SELECT hostname, date_trunc('hour', "timestamp") AS hour,
       count(*) FILTER (WHERE status = 'failure') AS failures,
       count(*) FILTER (WHERE status <> 'failure') AS successes,
       count(DISTINCT source_ip) AS distinct_sources
FROM ev GROUP BY ALL
