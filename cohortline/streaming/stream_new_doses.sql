SELECT DISTINCT participant_id, visit_number, dose_status, vaccine_type, study_day_text
FROM accrual_doses
