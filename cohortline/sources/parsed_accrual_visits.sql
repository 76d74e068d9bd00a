-- Accrual visits with their plans as numbers.
SELECT *,
    CASE WHEN regexp_full_match(serum_plan_text, ' *[+-]?[0-9]+(\.[0-9]+)? *')
        THEN trim(serum_plan_text)::DOUBLE END AS serum_plan,
    CASE WHEN regexp_full_match(pbmc_plan_text, ' *[+-]?[0-9]+(\.[0-9]+)? *')
        THEN trim(pbmc_plan_text)::DOUBLE END AS pbmc_plan,
    coalesce(
        (serum_plan IS NULL
            AND serum_plan_text NOT IN ('N/A', 'NAN', 'Not Reported', 'Not reported'))
        OR (pbmc_plan IS NULL
            AND pbmc_plan_text NOT IN ('N/A', 'NAN', 'Not Reported', 'Not reported')),
        false
    ) AS is_bad
FROM accrual_visits
