-- uses: participant_event_order
WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY participant_id, feed) AS steps_allowed
    FROM participant_event_order
    WHERE event_kind = 'visit'
), doses AS (
    SELECT * FROM participant_event_order
    WHERE event_kind = 'dose' AND dose_status <> 'No vaccination event reported'
)
SELECT v.participant_id, v.feed, v.visit_index, d.dose_status, d.vaccine_type,
    trunc(v.study_day - d.study_day)::INTEGER AS days_since_dose,
    (v.event_position - d.event_position)::BIGINT AS steps_back,
    steps_allowed
FROM visits v
ASOF JOIN doses d
    ON v.participant_id = d.participant_id AND v.feed = d.feed
        AND v.event_position > d.event_position
WHERE steps_back > steps_allowed AND (d.dose_status ^@ 'Dose' OR d.dose_status ^@ 'Booster')
