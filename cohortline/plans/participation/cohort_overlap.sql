WITH names AS (
    SELECT DISTINCT participant_id, lower(trim(unnest(string_split(cohort, '|')), ' ')) AS name
    FROM accrual_visits
), memberships AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS size FROM names WHERE name NOT IN ('', 'no data')
)
SELECT a.name AS cohort_a, b.name AS cohort_b, count(*) AS members,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM memberships a
JOIN memberships b ON a.participant_id = b.participant_id AND a.name <= b.name
GROUP BY a.name, b.name, a.size, b.size
