-- uses: parsed_specimens, parsed_submitted_doses
WITH shots AS (
    SELECT participant_id, raw_day, dose_status, vaccine_type
    FROM parsed_submitted_doses
    WHERE is_shot AND raw_day IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY participant_id, raw_day ORDER BY dose_status, vaccine_type NULLS LAST
    ) = 1
)
SELECT specimen_id, earlier.dose_status, earlier.vaccine_type,
    b.raw_day - earlier.raw_day AS days_since_dose,
    later.raw_day - b.raw_day AS days_to_next_dose
FROM parsed_specimens b
ASOF LEFT JOIN shots earlier
    ON b.participant_id = earlier.participant_id AND b.raw_day > earlier.raw_day
ASOF LEFT JOIN shots later ON b.participant_id = later.participant_id AND b.raw_day <= later.raw_day
WHERE NOT b.is_void
