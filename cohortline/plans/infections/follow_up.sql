-- Each participant's time at risk of a first infection: study days 1 through end_day.
-- uses: parsed_tests
WITH spans AS (
    SELECT participant_id, min(raw_day) AS offset_value, max(raw_day) - min(raw_day) AS last_day
    FROM submitted_visits
    WHERE participant_id IS NOT NULL
    GROUP BY participant_id
), infections AS (
    SELECT participant_id, min(floor(raw_day - offset_value))::INTEGER AS infection_day
    FROM spans JOIN parsed_tests USING (participant_id)
    WHERE is_positive AND floor(raw_day - offset_value) BETWEEN 1 AND last_day
    GROUP BY participant_id
)
SELECT participant_id, offset_value, coalesce(infection_day, last_day) AS end_day,
    infection_day IS NOT NULL AS infected
FROM spans
LEFT JOIN infections USING (participant_id)
WHERE last_day >= 1
