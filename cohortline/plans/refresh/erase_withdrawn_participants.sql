-- uses: visit_vaccination_timeline, sample_collection
WITH withdrawn AS (
    SELECT participant_id FROM participants
    WHERE anchor_date BETWEEN DATE '2020-10-01' AND DATE '2020-10-31'
), marked_visits AS (
    SELECT visit_id, participant_id IN (FROM withdrawn) OR visit_id[:9] IN (FROM withdrawn) AS named
    FROM submitted_visits
), marked_specimens AS (
    SELECT specimen_id,
           participant_id IN (FROM withdrawn) OR visit_id[:9] IN (FROM withdrawn)
               OR specimen_id[:9] IN (FROM withdrawn) AS named,
           visit_id IN (SELECT visit_id FROM marked_visits WHERE named) AS linked
    FROM biospecimens
), marked_aliquots AS (
    SELECT aliquot_id,
           aliquot_id[:9] IN (FROM withdrawn) OR specimen_id[:9] IN (FROM withdrawn) AS named,
           specimen_id IN (SELECT specimen_id FROM marked_specimens WHERE named OR linked) AS linked
    FROM aliquots
), owned(table_name, participant_id) AS (
    SELECT 'participants', participant_id FROM participants
    UNION ALL SELECT 'accrual_participants', participant_id FROM accrual_participants
    UNION ALL SELECT 'visit_offsets', participant_id FROM visit_offsets
    UNION ALL SELECT 'accrual_visits', participant_id FROM accrual_visits
    UNION ALL SELECT 'submitted_doses', participant_id FROM submitted_doses
    UNION ALL SELECT 'accrual_doses', participant_id FROM accrual_doses
    UNION ALL SELECT 'visit_vaccination_timeline', participant_id FROM visit_vaccination_timeline
    UNION ALL SELECT 'sample_collection', participant_id FROM sample_collection
), marked(table_name, named, linked) AS (
    SELECT table_name, participant_id IN (FROM withdrawn), false FROM owned
    UNION ALL SELECT 'submitted_visits', named, false FROM marked_visits
    UNION ALL SELECT 'biospecimens', named, linked FROM marked_specimens
    UNION ALL SELECT 'aliquots', named, linked FROM marked_aliquots
    UNION ALL SELECT 'test_reports', visit_id[:9] IN (FROM withdrawn),
                     visit_id IN (SELECT visit_id FROM marked_visits WHERE named)
    FROM test_reports
    UNION ALL SELECT 'vial_receipts', current_label[:9] IN (FROM withdrawn),
                     current_label IN (SELECT aliquot_id FROM marked_aliquots WHERE named OR linked)
    FROM vial_receipts
)
SELECT table_name,
       count(*) FILTER (named) AS named_rows,
       count(*) FILTER (linked AND named IS NOT TRUE) AS linked_rows,
       count(marked.table_name) FILTER ((named OR linked) IS NOT TRUE) AS kept_rows
FROM unnest([
    'participants', 'accrual_participants', 'visit_offsets', 'submitted_visits', 'accrual_visits',
    'submitted_doses', 'accrual_doses', 'test_reports', 'biospecimens', 'aliquots', 'vial_receipts',
    'visit_vaccination_timeline', 'sample_collection'
]) AS listed(table_name) LEFT JOIN marked USING (table_name)
GROUP BY table_name
