-- uses: parsed_tests, first_visit_offset, numbered_visits
WITH visit_days AS (
    SELECT participant_id, coalesce(study_day, -1000) AS day,
        min(visit_index) AS first_index, max(visit_index) AS last_index
    FROM numbered_visits
    WHERE feed = 'submitted'
    GROUP BY ALL
), last_visits AS (
    SELECT participant_id, arg_max(last_index, day) AS final_index FROM visit_days GROUP BY ALL
), tests AS (
    SELECT participant_id, raw_day - offset_value AS test_day, test_status, final_index
    FROM parsed_tests
    JOIN first_visit_offset USING (participant_id)
    JOIN last_visits USING (participant_id)
    WHERE raw_day IS NOT NULL
)
SELECT t.participant_id, coalesce(v.first_index, final_index) AS visit_index, test_day, test_status,
    CASE
        WHEN contains(test_status, 'Positive') THEN 'Postivie Test'
        WHEN contains(test_status, 'Negative') THEN 'Negative Test'
        WHEN contains(test_status, 'Likely') THEN 'Likely Postivie'
    END AS test_result
FROM tests t
ASOF LEFT JOIN visit_days v ON t.participant_id = v.participant_id AND t.test_day < v.day
