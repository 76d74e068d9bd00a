-- uses: valid_vial_rows, pivot_specimen_counts
SELECT visit_id, participant_id, raw_day, serum_count, pbmc_count, other_count
FROM valid_vial_rows
JOIN pivot_specimen_counts USING (visit_id)
