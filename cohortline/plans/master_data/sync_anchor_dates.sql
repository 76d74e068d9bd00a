SELECT p.participant_id,
    coalesce(a.anchor_date, p.anchor_date) AS anchor_date,
    p.anchor_date AS old_anchor_date,
    a.anchor_date IS NOT NULL AND a.anchor_date IS DISTINCT FROM p.anchor_date AS changed
FROM participants p
LEFT JOIN accrual_participants a USING (participant_id)
