WITH paused AS (
    SELECT left(specimen_id, 2) AS site, loaded_at, specimen_type,
        loaded_at > lag(loaded_at) OVER (PARTITION BY site ORDER BY loaded_at) + INTERVAL 30 MINUTE
            AS after_pause
    FROM biospecimens
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY site ORDER BY loaded_at) AS pauses
    FROM paused
)
SELECT site, min(loaded_at) AS first_at, max(loaded_at) AS last_at, count(*) AS specimens,
    count(*) - count(specimen_type) AS untyped
FROM numbered
GROUP BY site, pauses
