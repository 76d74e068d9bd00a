-- uses: visit_sample_totals
SELECT * FROM visit_sample_totals
