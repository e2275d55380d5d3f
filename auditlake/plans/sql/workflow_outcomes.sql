WITH weeks AS (
    SELECT workflow_type,
           date_trunc('week', make_timestamp(epoch_us(started_at)))::DATE AS week_start,
           count(*) AS run_count, count(*) FILTER (status = 'completed') AS completed_runs,
           count(*) FILTER (status = 'failed') AS failed_runs,
           count(*) FILTER (status IN ('started', 'in_progress')) AS open_runs,
           count(*) FILTER (status IN ('started', 'in_progress')
                            AND started_at < TIMESTAMPTZ '2025-03-31 00:00:00+00') AS stuck_runs,
           list(took ORDER BY took) FILTER (status = 'completed' AND took >= 0) AS durations
    FROM (SELECT *, epoch_us(completed_at) - epoch_us(started_at) AS took FROM workflow_history)
    GROUP BY ALL
)
SELECT * EXCLUDE (durations), failed_runs / nullif(completed_runs + failed_runs, 0) AS failure_rate,
       durations[ceil(len(durations) / 2)::BIGINT] AS median_micros,
       durations[ceil(95 * len(durations) / 100)::BIGINT] AS p95_micros
FROM weeks
