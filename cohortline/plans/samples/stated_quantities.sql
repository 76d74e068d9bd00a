-- The sample table before its quantities are made consistent.
-- uses: numbered_visits, exact_sample_totals, clean_planned_quantities
WITH pairs AS (
    SELECT participant_id, visit_index, s.visit_id, a.visit_number,
        CASE
            WHEN s.visit_number IS NOT NULL THEN coalesce(s.study_day, -1000)
            WHEN a.feed IS NOT NULL THEN coalesce(a.study_day, -1000)
        END AS day,
        bool_or(s.feed IS NOT NULL) OVER (PARTITION BY participant_id) AS has_submitted
    FROM (SELECT * FROM numbered_visits WHERE feed = 'submitted') s
    FULL JOIN (SELECT * FROM numbered_visits WHERE feed = 'accrual') a
        USING (participant_id, visit_index)
)
SELECT participant_id, visit_index,
    coalesce(a.anchor_date, if(has_submitted, p.anchor_date, NULL), DATE '2000-01-01') + day
        AS event_date,
    coalesce(serum_planned, -1) AS serum_plan,
    coalesce((serum_submitted - serum_error)::DOUBLE, -1) AS serum_sent,
    coalesce(serum_received::DOUBLE, -1) AS serum_in,
    coalesce(pbmc_planned, -1) AS pbmc_plan,
    coalesce((pbmc_submitted - pbmc_error)::DOUBLE, -1) AS pbmc_sent,
    coalesce(pbmc_received::DOUBLE, -1) AS pbmc_in
FROM pairs
LEFT JOIN accrual_participants a USING (participant_id)
LEFT JOIN participants p USING (participant_id)
LEFT JOIN clean_planned_quantities USING (participant_id, visit_number)
LEFT JOIN exact_sample_totals USING (visit_id)
