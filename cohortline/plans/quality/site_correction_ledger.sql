-- uses: site_findings
-- uses as of 2022-07-01: site_findings as first_findings
-- uses as of 2023-01-01: site_findings as second_findings
WITH runs AS (
    SELECT *, 1 AS run FROM first_findings
    UNION ALL SELECT *, 2 FROM second_findings
    UNION ALL SELECT *, 3 FROM site_findings
)
SELECT check_name, record_id, issue, left(record_id, 2) AS site,
    min(run) AS first_run, max(run) AS last_run,
    CASE WHEN last_run < 3 THEN 'resolved' WHEN first_run = 3 THEN 'new' ELSE 'open' END AS status
FROM runs
GROUP BY check_name, record_id, issue
