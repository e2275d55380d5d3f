-- uses: logged
SELECT selection, event_id, event_type, "timestamp", framework, region
FROM (
    SELECT 'framework' AS selection, * FROM logged WHERE framework IN ('PAYNOR_3', 'ORDAN410')
    UNION ALL SELECT 'region', * FROM logged WHERE region = 'ESTMORA'
)
