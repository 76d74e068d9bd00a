WITH cleaned AS (
    SELECT *,
        nullif(nullif(nullif(replace(cohort, '''', ''), ''), '-10000'), '-10000.0') AS new_cohort,
        nullif(nullif(nullif(replace(classification, '''', ''), ''), '-10000'), '-10000.0')
            AS new_class
    FROM submitted_visits
)
SELECT visit_id, new_cohort AS cohort, new_class AS classification,
    new_cohort IS DISTINCT FROM c.cohort OR new_class IS DISTINCT FROM c.classification AS changed
FROM cleaned c
