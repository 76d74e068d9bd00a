-- uses: parsed_specimens
WITH RECURSIVE mixups AS (
    SELECT b.participant_id AS labelled_as, v.participant_id AS taken_from
    FROM parsed_specimens b
    JOIN submitted_visits v USING (visit_id)
    WHERE NOT is_void AND b.participant_id <> v.participant_id
), links(person, other) AS (
    SELECT labelled_as, taken_from FROM mixups UNION SELECT taken_from, labelled_as FROM mixups
), reached(origin, person) AS (
    SELECT person, person FROM links GROUP BY person HAVING person < min(other)
    UNION
    SELECT origin, other FROM reached JOIN links USING (person) WHERE other > origin
), members AS (
    SELECT person, min(origin) AS cluster_id FROM reached GROUP BY person
), specimens AS (
    SELECT cluster_id, count(*) AS mixed_specimens
    FROM mixups JOIN members ON person = labelled_as
    GROUP BY cluster_id
)
SELECT person AS participant_id, cluster_id,
    count(*) OVER (PARTITION BY cluster_id) AS cluster_size, mixed_specimens
FROM members
JOIN specimens USING (cluster_id)
