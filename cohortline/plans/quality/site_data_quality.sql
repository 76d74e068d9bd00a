-- uses: first_visit_offset, known_anchors, parsed_specimens
WITH visits AS (
    SELECT v.*, loaded_at::DATE - (anchor + (raw_day - offset_value)) AS lag_days,
        EXISTS (SELECT * FROM participants p WHERE p.participant_id = v.participant_id)
            AS is_listed,
        EXISTS (
            SELECT * FROM parsed_specimens b WHERE b.visit_id = v.visit_id AND NOT is_void
        ) AS is_sampled
    FROM submitted_visits v
    LEFT JOIN first_visit_offset USING (participant_id)
    LEFT JOIN known_anchors USING (participant_id)
)
SELECT left(visit_id, 2) AS site, count(*) AS visits,
    count(*) - count(raw_day) AS undated,
    count(*) - count(visit_number) AS unnumbered,
    count(*) FILTER (NOT is_listed) AS unlisted,
    count(*) FILTER (NOT is_sampled) AS without_specimen,
    count(*) FILTER (lag_days > 90) AS late,
    avg(lag_days) AS mean_lag_days
FROM visits
GROUP BY site
