WITH days AS (
    SELECT DISTINCT participant_id, raw_day - min(raw_day) OVER (PARTITION BY participant_id) AS day
    FROM submitted_visits
    WHERE participant_id IS NOT NULL AND raw_day IS NOT NULL
), intervals AS (
    SELECT a.participant_id, a.day AS from_day, b.day AS to_day, b.day - a.day AS gap_days
    FROM days a
    ASOF JOIN days b ON a.participant_id = b.participant_id AND a.day < b.day
), usual AS (
    SELECT participant_id, median(gap_days) AS usual_days
    FROM intervals GROUP BY participant_id HAVING count(*) >= 3
)
SELECT * FROM intervals JOIN usual USING (participant_id) WHERE gap_days > 2 * usual_days
