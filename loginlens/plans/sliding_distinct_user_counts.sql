-- Distinct usernames and failures of the same source in [t - 10 min, t], by self-join.
WITH ev AS (SELECT DISTINCT ON (source_file, line_number) *, epoch_us("timestamp") AS t FROM auth_events),
f AS (SELECT * FROM ev WHERE status = 'failure')
SELECT a.source_file, a.line_number, a.source_ip, a."timestamp",
       count(DISTINCT b.username) AS distinct_users, count(*) AS window_count
FROM f a JOIN f b ON a.source_ip = b.source_ip AND b.t BETWEEN a.t - 600000000 AND a.t
GROUP BY ALL
