-- uses: participant_event_order
WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY participant_id, feed) AS reach
    FROM participant_event_order
    WHERE event_kind = 'visit'
), doses AS (
    SELECT * FROM participant_event_order
    WHERE event_kind = 'dose' AND dose_status <> 'No vaccination event reported'
), searched AS (
    SELECT v.participant_id, v.feed, v.visit_index, v.study_day,
        d.dose_status AS hit_status, d.vaccine_type AS hit_type, d.study_day AS hit_day,
        CASE
            WHEN v.event_position - d.event_position <= reach AND d.dose_status = 'Unvaccinated'
                THEN 'unvaccinated'
            WHEN v.event_position - d.event_position <= reach THEN 'hit'
            WHEN v.event_position <= reach THEN 'no data'
            ELSE 'out of steps'
        END AS outcome
    FROM visits v
    ASOF LEFT JOIN doses d
        ON v.participant_id = d.participant_id AND v.feed = d.feed
        AND v.event_position > d.event_position
)
SELECT participant_id, feed, visit_index, study_day::INTEGER AS study_day,
    CASE outcome
        WHEN 'no data' THEN 'No Vaccination Data' WHEN 'out of steps' THEN 'N/A' ELSE hit_status
    END AS dose_status,
    CASE outcome WHEN 'hit' THEN hit_type WHEN 'out of steps' THEN NULL ELSE 'N/A' END
        AS vaccine_type,
    CASE outcome
        WHEN 'hit' THEN trunc(study_day - hit_day)::INTEGER WHEN 'out of steps' THEN 0
    END AS days_since_dose
FROM searched
