-- The distinct raw days of each participant's submitted shots.
-- uses: parsed_submitted_doses
SELECT DISTINCT participant_id, raw_day AS shot_day
FROM parsed_submitted_doses
WHERE is_shot AND participant_id IS NOT NULL AND raw_day IS NOT NULL
