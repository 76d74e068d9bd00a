-- uses: visit_vaccination_timeline
WITH steps AS (
    SELECT coalesce(a.dose_status, '(none)') AS from_status,
        coalesce(b.dose_status, '(none)') AS to_status,
        nullif(b.study_day, -1000) - nullif(a.study_day, -1000) AS days
    FROM visit_vaccination_timeline a
    JOIN visit_vaccination_timeline b
        ON a.participant_id = b.participant_id AND b.visit_index = a.visit_index + 1
)
SELECT from_status, to_status, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share,
    median(days) AS median_days
FROM steps
GROUP BY from_status, to_status
