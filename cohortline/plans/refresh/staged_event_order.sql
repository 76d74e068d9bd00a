-- uses: participant_event_order
SELECT * FROM participant_event_order
