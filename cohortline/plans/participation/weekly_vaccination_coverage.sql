-- uses: parsed_accrual_doses
WITH observations AS (
    SELECT participant_id, anchor_date, unnest(generate_series(0, max(study_day), 7))::INTEGER
        AS day
    FROM accrual_participants
    JOIN accrual_visits USING (participant_id)
    WHERE anchor_date IS NOT NULL
    GROUP BY participant_id, anchor_date
), shots AS (
    SELECT participant_id, min(study_day) AS first_shot,
        min(study_day) FILTER (dose_status ^@ 'Booster') AS first_booster
    FROM parsed_accrual_doses
    WHERE is_shot
    GROUP BY participant_id
)
SELECT left(participant_id, 2) AS site,
    anchor_date + day - dayofweek(anchor_date + day)::INTEGER AS week_start,
    count(*) AS followed,
    count(*) FILTER (first_shot <= day) AS vaccinated,
    count(*) FILTER (first_booster <= day) AS boosted
FROM observations
LEFT JOIN shots USING (participant_id)
GROUP BY ALL
