WITH delays AS (
    SELECT unnest([left(aliquot_id, 2), '(all)']) AS site,
        (r.loaded_at::DATE - a.loaded_at::DATE)::INTEGER AS days
    FROM aliquots a
    JOIN vial_receipts r ON current_label = aliquot_id
), sorted AS (
    SELECT site, count(*) AS vials, list(days ORDER BY days) AS days FROM delays GROUP BY site
)
SELECT site, vials, days[1] AS min_days,
    days[(vials * 50 + 99) // 100] AS p50_days,
    days[(vials * 90 + 99) // 100] AS p90_days,
    days[(vials * 99 + 99) // 100] AS p99_days,
    days[-1] AS max_days
FROM sorted
