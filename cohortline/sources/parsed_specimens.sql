-- Specimens with whether each is void.
SELECT *,
    coalesce(specimen_comment IN (
        'Previously submitted in error',
        'Biospecimens were not collected.'
    ), false) AS is_void
FROM biospecimens
