-- uses: parsed_specimens, parsed_aliquots
WITH outstanding AS (
    SELECT a.*, lower(specimen_type) AS kind,
        (SELECT max(loaded_at)::DATE FROM aliquots) - a.loaded_at::DATE AS age
    FROM parsed_aliquots a
    JOIN parsed_specimens b USING (specimen_id)
    ANTI JOIN vial_receipts ON current_label = aliquot_id
    WHERE NOT a.is_void AND NOT b.is_void
)
SELECT left(aliquot_id, 2) AS site,
    if(kind IN ('serum', 'pbmc'), kind, 'other') AS material,
    CASE WHEN age > 365 THEN '366+' WHEN age > 90 THEN '91-365' WHEN age > 30 THEN '31-90'
        ELSE '0-30' END AS age_band,
    count(*) AS vials,
    count(DISTINCT specimen_id) AS specimens,
    sum(coalesce(aliquot_volume, 0))::DOUBLE AS total_volume,
    max(age)::INTEGER AS oldest_days
FROM outstanding
GROUP BY ALL
