-- Password-spray alerts by a plain self-join: candidates rank by distinct
-- usernames in [T - 10 min, T], then by failures, then earliest T.
WITH ev AS (
    SELECT DISTINCT ON (source_file, line_number) * FROM auth_events
),
f AS (
    SELECT *, epoch_us("timestamp") AS t FROM ev WHERE status = 'failure'
),
cand AS (
    SELECT a.source_ip, a.t AS window_end, count(DISTINCT b.username) AS users, count(*) AS n
    FROM (SELECT DISTINCT source_ip, t FROM f) a
    JOIN f b ON a.source_ip = b.source_ip AND b.t BETWEEN a.t - 600000000 AND a.t
    GROUP BY a.source_ip, a.t
),
peak AS (
    SELECT * FROM cand
    QUALIFY row_number() OVER (PARTITION BY source_ip ORDER BY users DESC, n DESC, window_end) = 1
),
m AS (
    SELECT f.*, p.window_end FROM peak p
    JOIN f ON f.source_ip = p.source_ip AND f.t BETWEEN p.window_end - 600000000 AND p.window_end
    WHERE p.users >= 4
)
SELECT
    'SSH-PS-002' AS rule_id,
    'high' AS severity,
    source_ip,
    list_sort(list_distinct(list(hostname))) AS hostnames,
    CAST(NULL AS VARCHAR) AS username,
    min("timestamp") AS first_seen,
    max("timestamp") AS last_seen,
    count(*) AS event_count,
    list_sort(list_distinct(list(username))) AS unique_users,
    list(raw ORDER BY t, source_file, line_number)[1:10] AS evidence
FROM m
GROUP BY source_ip
