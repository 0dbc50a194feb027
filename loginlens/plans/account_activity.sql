-- Per exact account name: failures, successes, failing sources, hosts, last failure.
WITH ev AS (SELECT DISTINCT ON (source_file, line_number) * FROM auth_events)
SELECT username,
       count(*) FILTER (WHERE status = 'failure') AS failures,
       count(*) FILTER (WHERE status <> 'failure') AS successes,
       count(DISTINCT source_ip) FILTER (WHERE status = 'failure') AS failing_sources,
       count(DISTINCT hostname) AS hosts,
       max("timestamp") FILTER (WHERE status = 'failure') AS last_failure
FROM ev GROUP BY username
