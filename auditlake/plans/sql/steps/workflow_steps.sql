-- uses: logged
-- Correlated events, numbered, with the numbers of their run's first and last step.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY correlation_id ORDER BY "timestamp", id) AS step
    FROM logged WHERE correlation_id IS NOT NULL
),
started AS (
    SELECT *, min(step) FILTER (event_type = 'WorkflowStarted') OVER workflow AS start_step,
           count(*) OVER workflow AS step_count
    FROM numbered WINDOW workflow AS (PARTITION BY correlation_id)
)
SELECT *, min(step) FILTER (event_type = 'WorkflowComplete' AND step > start_step)
              OVER (PARTITION BY correlation_id) AS end_step
FROM started
