-- Success-after-failures alerts by a plain self-join: for each success, the
-- identity's failures before it in (time, seq) order and at most 10 minutes
-- earlier; the first success with at least 3 of them alerts.
WITH ev AS (
    SELECT DISTINCT ON (source_file, line_number) *, epoch_us("timestamp") AS t FROM auth_events
),
s AS (SELECT * FROM ev WHERE status <> 'failure'),
f AS (SELECT * FROM ev WHERE status = 'failure'),
rf AS (
    SELECT s.source_file AS s_file, s.line_number AS s_line, f.*
    FROM s JOIN f
      ON f.hostname = s.hostname AND f.source_ip = s.source_ip AND f.username = s.username
     AND f.t BETWEEN s.t - 600000000 AND s.t
     AND (f.t < s.t OR (f.t = s.t AND (f.source_file < s.source_file
          OR (f.source_file = s.source_file AND f.line_number < s.line_number))))
),
cnt AS (
    SELECT s.*, (SELECT count(*) FROM rf WHERE rf.s_file = s.source_file AND rf.s_line = s.line_number) AS recent
    FROM s
),
firsts AS (
    SELECT * FROM cnt WHERE recent >= 3
    QUALIFY row_number() OVER (PARTITION BY hostname, source_ip, username ORDER BY t, source_file, line_number) = 1
),
members AS (
    SELECT firsts.source_file AS s_file, firsts.line_number AS s_line, rf.t, rf.source_file, rf.line_number, rf.raw, rf."timestamp"
    FROM firsts JOIN rf ON rf.s_file = firsts.source_file AND rf.s_line = firsts.line_number
    UNION ALL
    SELECT source_file, line_number, t, source_file, line_number, raw, "timestamp" FROM firsts
)
SELECT
    'SSH-SAF-003' AS rule_id,
    'critical' AS severity,
    firsts.source_ip,
    [firsts.hostname] AS hostnames,
    firsts.username,
    min(members."timestamp") AS first_seen,
    firsts."timestamp" AS last_seen,
    firsts.recent + 1 AS event_count,
    [firsts.username] AS unique_users,
    list(members.raw ORDER BY members.t, members.source_file, members.line_number)[1:10] AS evidence
FROM firsts JOIN members ON members.s_file = firsts.source_file AND members.s_line = firsts.line_number
GROUP BY ALL
