-- uses: follow_up, shot_days
WITH people AS (
    SELECT *, EXISTS (
        SELECT * FROM shot_days s
            WHERE s.participant_id = f.participant_id AND shot_day < offset_value
    ) AS vaccinated
    FROM follow_up f
), exits AS (
    SELECT vaccinated, end_day AS study_day,
        (sum(count(*)) OVER (PARTITION BY vaccinated ORDER BY end_day DESC))::BIGINT AS at_risk,
        count(*) FILTER (infected) AS infections,
        count(*) FILTER (NOT infected) AS censored
    FROM people
    GROUP BY vaccinated, end_day
)
SELECT *, product(1 - infections / at_risk) OVER (PARTITION BY vaccinated ORDER BY study_day)
    AS survival
FROM exits
