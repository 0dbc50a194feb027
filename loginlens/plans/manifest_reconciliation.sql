-- Manifest rows against files that have lines.
WITH listed AS (SELECT source_file, count(*) AS deliveries, max(received_at) AS last_received FROM log_files GROUP BY 1),
present AS (SELECT source_file, count(*) AS line_count FROM auth_log_lines GROUP BY 1)
SELECT coalesce(l.source_file, p.source_file) AS source_file,
       coalesce(l.deliveries, 0) AS deliveries,
       coalesce(p.line_count, 0) > 0 AS present,
       coalesce(p.line_count, 0) AS line_count,
       l.last_received,
       CASE WHEN coalesce(l.deliveries, 0) > 0 AND coalesce(p.line_count, 0) = 0 THEN 'missing'
            WHEN coalesce(p.line_count, 0) > 0 AND coalesce(l.deliveries, 0) = 0 THEN 'unlisted'
            WHEN coalesce(p.line_count, 0) > 0 AND l.deliveries > 1 THEN 'redelivered'
            ELSE 'ok' END AS state
FROM listed l FULL OUTER JOIN present p ON l.source_file = p.source_file
