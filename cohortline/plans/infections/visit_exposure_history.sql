-- uses: shot_days, infection_episodes, breakthrough_infections
WITH shots AS (
    SELECT visit_id, count(shot_day) AS n, min(shot_day) AS earliest, max(shot_day) AS latest
    FROM submitted_visits v
    LEFT JOIN shot_days s ON s.participant_id = v.participant_id AND shot_day < raw_day
    WHERE v.participant_id IS NOT NULL AND raw_day IS NOT NULL
    GROUP BY ALL
), infections AS (
    SELECT visit_id, count(start_day) AS n, min(start_day) AS earliest, max(start_day) AS latest,
        max(start_day) FILTER (is_breakthrough) AS latest_breakthrough
    FROM submitted_visits v
    LEFT JOIN infection_episodes e ON e.participant_id = v.participant_id AND start_day < v.raw_day
    LEFT JOIN breakthrough_infections b
        ON b.participant_id = e.participant_id AND b.raw_day = start_day
    WHERE v.participant_id IS NOT NULL AND v.raw_day IS NOT NULL
    GROUP BY ALL
)
SELECT visit_id, participant_id,
    CASE
        WHEN s.n IS NULL THEN 'unknown' WHEN s.n = 0 AND i.n = 0 THEN 'none'
        WHEN i.n = 0 THEN 'vaccinated' WHEN s.n = 0 THEN 'infected'
        WHEN s.earliest < i.earliest THEN 'vaccinated_then_infected'
        ELSE 'infected_then_vaccinated'
    END AS exposure,
    s.n AS shots, i.n AS infections, raw_day - s.latest AS days_since_shot,
    raw_day - i.latest AS days_since_infection,
    raw_day - latest_breakthrough AS days_since_breakthrough
FROM submitted_visits
LEFT JOIN shots s USING (visit_id)
LEFT JOIN infections i USING (visit_id)
