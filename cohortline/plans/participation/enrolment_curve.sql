-- uses: known_anchors
WITH enrolments AS (
    SELECT left(participant_id, 2) AS site, anchor - dayofweek(anchor)::INTEGER AS sunday,
        count(*) AS people
    FROM known_anchors
    GROUP BY ALL
), weeks AS (
    SELECT site, unnest(generate_series(min(sunday), max(sunday), INTERVAL 7 DAY))::DATE
        AS week_start
    FROM enrolments
    GROUP BY site
)
SELECT site, week_start,
    sum(if(sunday = week_start, people, 0))::BIGINT AS enrolled,
    sum(if(sunday <= week_start, people, 0))::BIGINT AS cumulative,
    sum(if(sunday BETWEEN week_start - 21 AND week_start, people, 0))::BIGINT AS last_four_weeks
FROM weeks
JOIN enrolments USING (site)
GROUP BY site, week_start
