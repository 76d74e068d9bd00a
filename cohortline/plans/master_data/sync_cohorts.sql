WITH latest AS (
    SELECT participant_id, cohort, site_cohort
    FROM accrual_visits
    WHERE cohort <> 'No Data'
    QUALIFY row_number() OVER (
        PARTITION BY participant_id
        ORDER BY visit_number DESC, cohort DESC, site_cohort DESC NULLS LAST
    ) = 1
)
SELECT v.visit_id, v.participant_id,
    coalesce(a.cohort, v.cohort) AS cohort,
    CASE WHEN a.cohort IS NULL THEN v.classification
        ELSE coalesce(a.site_cohort, 'No Data') END AS classification,
    a.cohort IS NOT NULL AS changed
FROM submitted_visits v
LEFT JOIN latest a ON a.participant_id = v.participant_id AND a.cohort IS DISTINCT FROM v.cohort
