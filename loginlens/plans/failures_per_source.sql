-- Per source: failures, the (file, line) of its first failure in input order, first and last time.
WITH ev AS (SELECT DISTINCT ON (source_file, line_number) * FROM auth_events)
SELECT source_ip, count(*) AS failures,
       arg_min(source_file, (source_file, line_number)) AS first_failure_seq_file,
       arg_min(line_number, (source_file, line_number)) AS first_failure_seq_line,
       min("timestamp") AS first_failure, max("timestamp") AS last_failure
FROM ev WHERE status = 'failure' GROUP BY source_ip
