SELECT aliquot_id, specimen_id, received_volume,
    floor((epoch_us(r.loaded_at) - epoch_us(a.loaded_at)) / 1000000)::BIGINT AS delay_seconds
FROM aliquots a
JOIN vial_receipts r ON current_label = aliquot_id
WHERE r.loaded_at BETWEEN a.loaded_at - INTERVAL 7 DAY AND a.loaded_at + INTERVAL 60 DAY
