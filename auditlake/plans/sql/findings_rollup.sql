-- uses: logged
SELECT (3 - bit_count(grouping(framework, region, severity)))::INTEGER AS detail_level,
       framework, region, severity,
       count(*) FILTER (event_type = 'ViolationFound') AS violations,
       count(*) FILTER (event_type = 'GapIdentified') AS gaps,
       count(DISTINCT workspace_id) AS workspace_count
FROM logged WHERE event_type IN ('ViolationFound', 'GapIdentified')
GROUP BY ROLLUP (framework, region, severity) HAVING count(*) > 0
