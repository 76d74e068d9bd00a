-- uses: parsed_aliquots
SELECT trim(lower(aliquot_comment), ' ') AS comment_text, count(*) AS vials
FROM parsed_aliquots
WHERE NOT is_void AND comment_text <> ''
GROUP BY comment_text
QUALIFY vials * 100 >= sum(vials) OVER ()
