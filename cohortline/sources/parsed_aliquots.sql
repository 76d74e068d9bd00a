-- Aliquots with their error comment as listed, and whether each is void.
-- uses: aliquot_errors
SELECT a.*, e.error_comment, e.error_comment IS NOT NULL AS is_void
FROM aliquots a
LEFT JOIN aliquot_errors e ON lower(a.aliquot_comment) = lower(e.error_comment)
