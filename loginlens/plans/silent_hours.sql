-- Every hour of the watch for every host, those without events, grouped into runs.
WITH ev AS (SELECT hostname, "timestamp" AS ts, epoch_us("timestamp") // 3600000000 AS h FROM auth_events),
watch AS (SELECT unnest(range(min(h), max(h) + 1)) AS h FROM ev),
silent AS (
  SELECT hostname, h FROM (SELECT DISTINCT hostname FROM ev), watch
  EXCEPT SELECT hostname, h FROM ev),
runs AS (SELECT hostname, h, h - row_number() OVER (PARTITION BY hostname ORDER BY h) AS run FROM silent),
spans AS (SELECT hostname, min(h) AS a, max(h) + 1 AS b FROM runs GROUP BY hostname, run)
SELECT hostname, make_timestamptz(a * 3600000000) AS silent_from, make_timestamptz(b * 3600000000) AS silent_until, b - a AS silent_hours,
  (SELECT max(ts) FROM ev WHERE ev.hostname = spans.hostname AND ev.h < a) AS last_event
FROM spans
