-- The comments with which a site withdraws a vial, in the order in which they are listed.
SELECT * FROM (VALUES
    (1, 'Aliquot does not exist; mistakenly included in initial file'),
    (2, 'Aliquot was unable to be located.'),
    (3, 'Previously submitted in error'),
    (4, 'Serum aliquots were not collected and cannot be shipped.'),
    (5, 'Expiration date not recorded, lot number not recorded; Sample unavailable, used in local experiments'),
    (6, 'Expiration date not recorded, lot number not recorded; No cells in aliquot; all cells from sample in single aliquot')
) AS errors(place, error_comment)
