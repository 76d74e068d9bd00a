-- uses: parsed_accrual_visits
SELECT participant_id, visit_number,
    coalesce(max(serum_plan), -1) AS serum_planned,
    coalesce(max(pbmc_plan), -1) AS pbmc_planned,
    count(*) AS reports,
    count(*) FILTER (is_bad) AS bad_reports
FROM parsed_accrual_visits
GROUP BY ALL
