-- uses: exact_sample_totals
SELECT * REPLACE (
    serum_submitted::DOUBLE AS serum_submitted,
    serum_received::DOUBLE AS serum_received,
    serum_error::DOUBLE AS serum_error,
    pbmc_error::DOUBLE AS pbmc_error
)
FROM exact_sample_totals
