WITH components AS (
    SELECT
        vec_id,
        generate_subscripts(embedding, 1) AS dimension,
        floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS component
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, found.vec_id, sum(asked.component * found.component) AS score
    FROM components AS asked
    JOIN components AS found ON asked.dimension = found.dimension AND asked.vec_id <> found.vec_id
    WHERE asked.vec_id % 100 = 0
    GROUP BY ALL
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id,
    score::BIGINT AS score
FROM scores
QUALIFY rank <= 10
