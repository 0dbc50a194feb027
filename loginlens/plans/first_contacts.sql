-- First event of each source on each host, and the host's first event of all.
WITH ev AS (SELECT DISTINCT ON (source_file, line_number) * FROM auth_events),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY hostname, source_ip ORDER BY "timestamp", source_file, line_number) AS n,
    min("timestamp") OVER (PARTITION BY hostname) AS host_since
  FROM ev)
SELECT hostname, source_ip, "timestamp" AS first_seen, username AS first_username, status AS first_status, host_since
FROM numbered WHERE n = 1
