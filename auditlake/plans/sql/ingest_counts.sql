-- uses: verdicts
SELECT *, sum(consumed) OVER so_far::BIGINT AS consumed_total,
       sum(stored) OVER so_far::BIGINT AS stored_total
FROM (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date, count(*) AS received,
           count(*) FILTER (reason IS NULL OR error_type = 'storage') AS consumed,
           count(*) FILTER (reason IS NULL) AS stored,
           count(*) FILTER (error_type = 'storage') AS storage_errors
    FROM verdicts GROUP BY ALL
)
WINDOW so_far AS (ORDER BY received_date)
