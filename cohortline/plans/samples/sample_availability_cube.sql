-- uses: visit_vaccination_timeline, sample_collection
WITH available AS (
    SELECT participant_id, serum_received AS serum,
        coalesce(cohort, '(none)') AS own_cohort,
        coalesce(dose_status, '(none)') AS own_status,
        CASE
            WHEN days_since_dose BETWEEN 0 AND 13 THEN '0-13'
            WHEN days_since_dose BETWEEN 14 AND 60 THEN '14-60'
            WHEN days_since_dose BETWEEN 61 AND 180 THEN '61-180'
            WHEN days_since_dose >= 181 THEN '181+'
            ELSE '(none)'
        END AS own_window
    FROM visit_vaccination_timeline
    JOIN sample_collection USING (participant_id, visit_index)
    WHERE serum_received > 0
)
SELECT coalesce(own_cohort, '(all)') AS cohort,
    coalesce(own_status, '(all)') AS dose_status,
    coalesce(own_window, '(all)') AS dose_window,
    count(*) AS visits, count(DISTINCT participant_id) AS donors, sum(serum) AS serum_received
FROM available
GROUP BY CUBE (own_cohort, own_status, own_window)
HAVING count(*) > 0
