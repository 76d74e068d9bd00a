-- uses: parsed_tests
WITH windowed AS (
    SELECT *, loaded_at::DATE - dayofweek(loaded_at)::INTEGER - unnest([0, 7, 14, 21])
        AS window_start
    FROM parsed_tests
    WHERE visit_id IS NOT NULL
)
SELECT left(visit_id, 2) AS site, window_start, count(*) AS reports,
    count(*) FILTER (is_positive) AS positives,
    count(*) FILTER (is_negative) AS negatives,
    positives / nullif(positives + negatives, 0) AS positivity
FROM windowed
GROUP BY site, window_start
