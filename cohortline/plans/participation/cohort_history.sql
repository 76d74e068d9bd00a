WITH visits AS (
    SELECT participant_id, visit_number, max(cohort) AS cohort
    FROM accrual_visits
    WHERE cohort <> 'No Data'
    GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY visit_number)
        - row_number() OVER (PARTITION BY participant_id, cohort ORDER BY visit_number) AS island
    FROM visits
), spells AS (
    SELECT participant_id, cohort, min(visit_number) AS first_visit, max(visit_number) AS last_visit
    FROM islands
    GROUP BY participant_id, cohort, island
)
SELECT participant_id,
    row_number() OVER (PARTITION BY participant_id ORDER BY first_visit)::INTEGER AS spell_number,
    cohort, first_visit, last_visit,
    last_visit = max(last_visit) OVER (PARTITION BY participant_id) AS is_current
FROM spells
