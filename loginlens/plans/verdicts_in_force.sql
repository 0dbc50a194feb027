-- The latest decided review per source (malicious wins on equal times), with review counts.
SELECT source_ip,
       arg_max(verdict, (reviewed_at, verdict = 'malicious', analyst)) FILTER (WHERE verdict IS NOT NULL) AS verdict,
       max(reviewed_at) FILTER (WHERE verdict IS NOT NULL) AS decided_at,
       arg_max(analyst, (reviewed_at, verdict = 'malicious', analyst)) FILTER (WHERE verdict IS NOT NULL) AS analyst,
       count(*) AS reviews
FROM analyst_verdicts GROUP BY source_ip
