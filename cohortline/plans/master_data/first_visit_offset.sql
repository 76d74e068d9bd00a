SELECT participant_id, min(raw_day) AS offset_value
FROM submitted_visits
WHERE participant_id IS NOT NULL
GROUP BY participant_id
