-- uses: reconcile_doses
WITH days AS (
    SELECT participant_id, study_day, min(dose_status) AS dose_status
    FROM reconcile_doses
    WHERE study_day <> -1000
        AND (dose_status = 'Unvaccinated' OR dose_status ^@ 'Dose' OR dose_status ^@ 'Booster')
    GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY study_day)
        - row_number() OVER (PARTITION BY participant_id, dose_status ORDER BY study_day) AS island
    FROM days
), periods AS (
    SELECT participant_id, dose_status, min(study_day) AS from_day
    FROM islands
    GROUP BY participant_id, dose_status, island
)
SELECT participant_id, (row_number() OVER by_day)::INTEGER AS period_number, dose_status, from_day,
    lead(from_day) OVER by_day AS to_day
FROM periods
WINDOW by_day AS (PARTITION BY participant_id ORDER BY from_day)
