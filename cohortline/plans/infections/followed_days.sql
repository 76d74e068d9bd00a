-- One row per participant and day at risk, with the number of earlier shot days, at most 3.
-- uses: follow_up, shot_days
WITH days AS (
    SELECT *, unnest(generate_series(1, end_day)) AS day FROM follow_up
), shots AS (
    SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY shot_day) AS shots
        FROM shot_days
)
SELECT d.participant_id, left(d.participant_id, 2) AS site, day,
    least(coalesce(shots, 0), 3)::INTEGER AS shot_count, infected AND day = end_day AS is_infection
FROM days d
ASOF LEFT JOIN shots s ON d.participant_id = s.participant_id AND day + offset_value > shot_day
