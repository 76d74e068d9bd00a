SELECT participant_id, min(raw_day) AS offset_value,
    first(visit_id ORDER BY raw_day, visit_id) FILTER (raw_day IS NOT NULL) AS first_visit_id,
    count(*) AS visits
FROM submitted_visits
WHERE participant_id IS NOT NULL
GROUP BY participant_id
