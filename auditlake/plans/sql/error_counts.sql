-- uses: verdicts
SELECT error_type, count(*) AS error_count, min(received_at) AS first_at,
       max(received_at) AS last_at
FROM verdicts WHERE reason IS NOT NULL GROUP BY ALL
