-- uses: refresh_offsets, sync_anchor_dates, sync_cohorts
-- uses: upsert_visit_timeline, upsert_sample_collection
-- uses as of 2022-07-01: refresh_offsets, sync_cohorts
-- uses as of 2022-07-01: visit_vaccination_timeline, sample_collection
WITH outcomes(run_number, table_name, change_type) AS (
    SELECT 1, 'visit_offsets', change_type FROM earlier_refresh_offsets
    UNION ALL SELECT 1, 'participants', if(changed, 'updated', 'kept') FROM sync_anchor_dates
    UNION ALL SELECT 1, 'submitted_visits', if(changed, 'updated', 'kept') FROM earlier_sync_cohorts
    UNION ALL SELECT 1, 'visit_vaccination_timeline', 'inserted'
        FROM earlier_visit_vaccination_timeline
    UNION ALL SELECT 1, 'sample_collection', 'inserted' FROM earlier_sample_collection
    UNION ALL
    SELECT 2, 'visit_offsets', CASE
        WHEN o.change_type IS NULL THEN 'inserted'
        WHEN o.offset_value IS DISTINCT FROM n.offset_value THEN 'updated'
        ELSE 'kept'
    END
    FROM refresh_offsets n LEFT JOIN earlier_refresh_offsets o USING (participant_id)
    UNION ALL SELECT 2, 'participants', 'kept' FROM participants
    UNION ALL
    SELECT 2, 'submitted_visits',
        if(n.cohort IS DISTINCT FROM coalesce(o.cohort, v.cohort), 'updated', 'kept')
    FROM sync_cohorts n
    JOIN submitted_visits v USING (visit_id)
    LEFT JOIN earlier_sync_cohorts o USING (visit_id)
    UNION ALL SELECT 2, 'visit_vaccination_timeline', change_type FROM upsert_visit_timeline
    UNION ALL SELECT 2, 'sample_collection', change_type FROM upsert_sample_collection
), expected AS (
    SELECT run_number, unnest(['visit_offsets', 'participants', 'submitted_visits',
        'visit_vaccination_timeline', 'sample_collection']) AS table_name
    FROM (VALUES (1), (2)) AS runs(run_number)
)
SELECT run_number, table_name,
    count(*) FILTER (change_type = 'inserted') AS inserted,
    count(*) FILTER (change_type = 'updated') AS updated,
    count(change_type) AS total_rows
FROM expected
LEFT JOIN outcomes USING (run_number, table_name)
GROUP BY ALL
