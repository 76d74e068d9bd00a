-- uses: visit_vaccination_timeline
SELECT * FROM visit_vaccination_timeline
