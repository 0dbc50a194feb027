-- For every success, the identity's failures before it (time, then seq) at most 10 minutes earlier.
WITH ev AS (SELECT DISTINCT ON (source_file, line_number) *, epoch_us("timestamp") AS t FROM auth_events)
SELECT s.source_file, s.line_number, s.hostname, s.source_ip, s.username, s."timestamp",
       count(f.t) AS recent_failures
FROM ev s LEFT JOIN ev f
  ON f.status = 'failure' AND f.hostname = s.hostname AND f.source_ip = s.source_ip
 AND f.username = s.username AND f.t BETWEEN s.t - 600000000 AND s.t
 AND (f.t < s.t OR f.source_file < s.source_file
      OR (f.source_file = s.source_file AND f.line_number < s.line_number))
WHERE s.status <> 'failure'
GROUP BY ALL
