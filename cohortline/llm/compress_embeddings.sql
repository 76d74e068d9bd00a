WITH RECURSIVE kept AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS v,
        row_number() OVER (ORDER BY vec_id) - 1 AS place
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), components AS (
    SELECT vec_id, place, unnest(range(len(v))) AS i, unnest(range(len(v))) * 16 // len(v) AS part,
        unnest(v) AS x
    FROM kept
), codebooks(round, part, entry, i, c) AS (
    SELECT 0, part, place, i, x FROM components WHERE place < 64
    UNION ALL (
        WITH distances AS (
            SELECT vec_id, components.part, entry, sum((x - c) * (x - c)) AS distance
            FROM components JOIN codebooks USING (i)
            WHERE round < 2
            GROUP BY ALL
        ), nearest AS (
            SELECT vec_id, part, arg_min(entry, (distance, entry)) AS entry
            FROM distances
            GROUP BY ALL
        ), means AS (
            SELECT entry, i, floor(sum(x) / count(*))::BIGINT AS mean
            FROM components JOIN nearest USING (vec_id, part)
            GROUP BY ALL
        )
        SELECT round + 1, part, entry, i, coalesce(mean, c)
        FROM codebooks LEFT JOIN means USING (entry, i)
        WHERE round < 2
    )
), distances AS (
    SELECT vec_id, components.part, entry, sum((x - c) * (x - c)) AS distance
    FROM components JOIN codebooks USING (i)
    WHERE round = 2
    GROUP BY ALL
), nearest AS (
    SELECT vec_id, part, arg_min(entry, (distance, entry)) AS entry, min(distance) AS distance
    FROM distances
    GROUP BY ALL
), coded AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
        sum(distance)::BIGINT AS error
    FROM nearest
    GROUP BY ALL
)
SELECT vec_id, code, error, sum(error) OVER (PARTITION BY label)::BIGINT AS label_error,
    (SELECT sha256(string_agg(c, ',' ORDER BY part, entry, i)) FROM codebooks WHERE round = 2)
        AS codebooks_sha256
FROM coded JOIN kept USING (vec_id)
