-- Per source: failures, successes, distinct accounts and hosts, first/last activity, success rate.
WITH ev AS (SELECT DISTINCT ON (source_file, line_number) * FROM auth_events)
SELECT source_ip,
       count(*) FILTER (WHERE status = 'failure') AS failures,
       count(*) FILTER (WHERE status <> 'failure') AS successes,
       count(DISTINCT username) AS distinct_users, count(DISTINCT hostname) AS distinct_hosts,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       (count(*) FILTER (WHERE status <> 'failure'))::DOUBLE / count(*) AS success_rate
FROM ev GROUP BY source_ip
