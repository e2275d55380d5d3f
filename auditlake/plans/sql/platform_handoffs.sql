-- uses: workflow_steps
SELECT a.platform AS from_platform, b.platform AS to_platform, count(*) AS handoffs,
       count(DISTINCT a.correlation_id) AS workflow_count,
       sum(epoch_us(b."timestamp") - epoch_us(a."timestamp"))::DOUBLE / count(*) / 1e6
           AS mean_wait_seconds,
       max(epoch_us(b."timestamp") - epoch_us(a."timestamp")) / 1e6 AS max_wait_seconds
FROM workflow_steps a
JOIN workflow_steps b ON b.correlation_id = a.correlation_id AND b.step = a.step + 1
WHERE a.platform != b.platform GROUP BY ALL
