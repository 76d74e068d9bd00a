-- uses: valid_vial_rows
SELECT visit_id,
    nullif(count(*) FILTER (specimen_type = 'Serum'), 0) AS serum_count,
    nullif(count(*) FILTER (specimen_type = 'PBMC'), 0) AS pbmc_count,
    nullif(count(*) FILTER (specimen_type NOT IN ('Serum', 'PBMC')), 0) AS other_count
FROM valid_vial_rows
GROUP BY visit_id
HAVING count(specimen_type) > 0
