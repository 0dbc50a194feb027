-- Collector delay per host and UTC day, in whole seconds (floor).
WITH ev AS (SELECT DISTINCT ON (source_file, line_number) *,
            floor((epoch_us(received_at) - epoch_us("timestamp")) / 1000000)::BIGINT AS delay FROM auth_events)
SELECT hostname, CAST(date_trunc('day', "timestamp") AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE received_at IS NULL) AS no_receipt, max(delay) AS max_delay_seconds,
       count(*) FILTER (WHERE delay > 3600) AS late_events, avg(delay) AS mean_delay_seconds
FROM ev GROUP BY ALL
