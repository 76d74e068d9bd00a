-- What one run of the three checks finds.
-- uses: data_issue_report, dose_sequence_audit, vial_discrepancies
SELECT 'data_issue_report' AS check_name, participant_id AS record_id, issue FROM data_issue_report
UNION SELECT 'dose_sequence_audit', participant_id, issue FROM dose_sequence_audit
UNION SELECT 'vial_discrepancies', current_label, issue FROM vial_discrepancies
