-- uses: sample_collection
WITH labelled AS (
    SELECT *, left(participant_id, 2) AS own_site,
        coalesce(strftime(event_date, '%Y-%m'), '(none)') AS own_month
    FROM sample_collection
), totals AS (
    SELECT coalesce(own_site, '(all)') AS site, coalesce(own_month, '(all)') AS event_month,
        count(*) AS visits,
        sum(greatest(serum_planned, 0)) AS serum_planned,
        sum(greatest(serum_submitted, 0)) AS serum_submitted,
        sum(greatest(serum_received, 0)) AS serum_received,
        sum(greatest(pbmc_planned, 0)) AS pbmc_planned,
        sum(greatest(pbmc_submitted, 0)) AS pbmc_submitted,
        sum(greatest(pbmc_received, 0)) AS pbmc_received
    FROM labelled
    GROUP BY ROLLUP (own_site, own_month)
)
SELECT *, serum_received / nullif(serum_planned, 0) AS serum_rate FROM totals WHERE visits > 0
