-- The twenty sources with most failures (ties by address), with distinct accounts and hosts.
WITH ev AS (SELECT DISTINCT ON (source_file, line_number) * FROM auth_events),
s AS (
    SELECT source_ip, count(*) AS failures, count(DISTINCT username) AS distinct_users,
           count(DISTINCT hostname) AS distinct_hosts, min("timestamp") AS first_seen, max("timestamp") AS last_seen
    FROM ev WHERE status = 'failure' GROUP BY source_ip
)
SELECT CAST(row_number() OVER (ORDER BY failures DESC, source_ip) AS INTEGER) AS rank, *
FROM s ORDER BY failures DESC, source_ip LIMIT 20
