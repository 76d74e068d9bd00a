-- Test reports with their participant, their raw day as a number, and their outcome.
SELECT *,
    left(visit_id, 9) AS participant_id,
    CASE WHEN regexp_full_match(raw_day_text, ' *[+-]?[0-9]+(\.[0-9]+)? *')
        THEN trim(raw_day_text)::DOUBLE END AS raw_day,
    coalesce(contains(test_status, 'Positive'), false) AS is_positive,
    coalesce(contains(test_status, 'Negative'), false) AND NOT is_positive AS is_negative
FROM test_reports
