-- uses: stated_quantities
SELECT participant_id, visit_index, event_date,
    greatest(serum_plan, serum_sent) AS serum_planned,
    serum_sent AS serum_submitted,
    least(serum_in, serum_sent) AS serum_received,
    greatest(pbmc_plan, pbmc_sent, pbmc_in) AS pbmc_planned,
    greatest(pbmc_sent, pbmc_in) AS pbmc_submitted,
    pbmc_in AS pbmc_received
FROM stated_quantities
