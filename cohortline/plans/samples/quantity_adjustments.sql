-- uses: stated_quantities, sample_collection
WITH cells AS (
    SELECT participant_id, visit_index,
        unnest(['serum_planned', 'serum_submitted', 'serum_received',
            'pbmc_planned', 'pbmc_submitted', 'pbmc_received']) AS quantity,
        unnest([serum_plan, serum_sent, serum_in, pbmc_plan, pbmc_sent, pbmc_in]) AS stated,
        unnest([serum_planned, serum_submitted, serum_received,
            pbmc_planned, pbmc_submitted, pbmc_received]) AS published
    FROM stated_quantities
    JOIN sample_collection USING (participant_id, visit_index)
)
SELECT * FROM cells WHERE stated NOT IN (-1, published)
