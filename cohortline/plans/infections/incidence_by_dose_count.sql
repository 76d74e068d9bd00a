-- uses: followed_days
SELECT site, shot_count, count(DISTINCT participant_id) AS people, count(*) AS person_days,
    count(*) FILTER (is_infection) AS infections,
    infections * 36525 / person_days AS rate_per_100_years
FROM followed_days
GROUP BY site, shot_count
