-- uses: parsed_submitted_doses
WITH doses AS (
    SELECT DISTINCT participant_id, dose_status, raw_day, is_shot,
        CASE dose_status
            WHEN 'Dose 2 of 2' THEN 'Dose 1 of 2' WHEN 'Dose 3' THEN 'Dose 2 of 2'
            WHEN 'Booster 2' THEN 'Booster 1' WHEN 'Booster 3' THEN 'Booster 2'
        END AS needs
    FROM parsed_submitted_doses
    WHERE NOT is_void AND dose_status IS NOT NULL AND raw_day IS NOT NULL
), checked AS (
    SELECT d.participant_id, d.dose_status, d.raw_day, unnest([
        if(d.needs IS NOT NULL AND NOT bool_or(o.dose_status = d.needs AND o.raw_day < d.raw_day),
            'missing_previous', NULL),
        if(d.is_shot AND bool_or(o.dose_status = d.dose_status AND o.raw_day < d.raw_day),
            'repeated_dose', NULL),
        if(d.is_shot AND bool_or(o.is_shot AND d.raw_day - o.raw_day BETWEEN 1 AND 13),
            'too_soon', NULL),
        if(d.is_shot
            AND bool_or(o.is_shot AND o.raw_day = d.raw_day AND o.dose_status <> d.dose_status),
            'same_day', NULL),
        if(d.dose_status = 'Unvaccinated' AND bool_or(o.is_shot AND o.raw_day < d.raw_day),
            'unvaccinated_after_shot', NULL)
    ]) AS issue
    FROM doses d
    JOIN doses o USING (participant_id)
    GROUP BY d.participant_id, d.dose_status, d.raw_day, d.is_shot, d.needs
)
SELECT * FROM checked WHERE issue IS NOT NULL
