-- The anchor of everyone for whom either master list gives one.
SELECT participant_id, coalesce(a.anchor_date, p.anchor_date) AS anchor
FROM participants p
FULL JOIN accrual_participants a USING (participant_id)
WHERE anchor IS NOT NULL
