-- uses: shot_days, parsed_specimens, parsed_aliquots
WITH shots AS (
    SELECT *, lead(shot_day) OVER (PARTITION BY participant_id ORDER BY shot_day) AS next_day
    FROM shot_days
), nearby AS (
    SELECT participant_id, shot_day, specimen_id, raw_day - shot_day AS days,
        next_day IS NULL OR raw_day <= next_day AS is_in_time
    FROM shots
    JOIN parsed_specimens b USING (participant_id)
    WHERE NOT is_void AND lower(specimen_type) = 'serum' AND EXISTS (
        SELECT * FROM parsed_aliquots a JOIN vial_receipts ON current_label = aliquot_id
        WHERE a.specimen_id = b.specimen_id AND NOT a.is_void
    )
), baselines AS (
    SELECT participant_id, shot_day, specimen_id AS before_specimen, -days AS days_before
    FROM nearby
    WHERE days BETWEEN -30 AND 0
    QUALIFY row_number() OVER (PARTITION BY participant_id, shot_day ORDER BY -days,
        specimen_id) = 1
), responses AS (
    SELECT participant_id, shot_day, specimen_id AS after_specimen, days AS days_after
    FROM nearby
    WHERE days BETWEEN 14 AND 60 AND is_in_time
    QUALIFY row_number() OVER (
        PARTITION BY participant_id, shot_day ORDER BY abs(days - 28), days, specimen_id
    ) = 1
)
SELECT * FROM baselines JOIN responses USING (participant_id, shot_day)
