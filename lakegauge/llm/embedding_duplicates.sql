WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS parts
    FROM embeddings
    WHERE list_count(embedding) = len(embedding)
        AND list_bool_and([isfinite(part) FOR part IN embedding])
        AND list_bool_or([part <> 0 FOR part IN embedding])
),
links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS other_id
    FROM usable one
    JOIN usable other ON one.label = other.label AND one.vec_id <> other.vec_id
    WHERE CASE WHEN len(one.parts) = len(other.parts)
        THEN list_cosine_similarity(one.parts, other.parts) >= 0.98 END
),
reached (vec_id, other_id) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT links.vec_id, reached.other_id
    FROM links JOIN reached ON links.other_id = reached.vec_id
    WHERE reached.other_id < links.vec_id
)
SELECT vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other_id) AS component_id,
    min(other_id) = vec_id AS kept
FROM reached
GROUP BY vec_id
