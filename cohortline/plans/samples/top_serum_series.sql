-- uses: exact_sample_totals
WITH series AS (
    SELECT participant_id, count(*) AS serum_visits, sum(serum_received) AS serum
    FROM submitted_visits
    JOIN exact_sample_totals USING (visit_id)
    WHERE serum_received > 0 AND participant_id IS NOT NULL
    GROUP BY participant_id
)
SELECT left(participant_id, 2) AS site,
    row_number() OVER (
        PARTITION BY site ORDER BY serum_visits DESC, serum DESC, participant_id
    )::INTEGER AS site_rank,
    participant_id, serum_visits, serum::DOUBLE AS serum_received
FROM series
QUALIFY site_rank <= 10
