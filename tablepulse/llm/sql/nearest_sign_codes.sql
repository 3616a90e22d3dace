WITH usable AS (
    SELECT vec_id, embedding
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
codes AS (
    SELECT
        vec_id,
        array_to_string(list_transform(embedding, lambda x: (x > 0)::INTEGER), '')::BIT AS code
    FROM usable
    WHERE len(embedding) = (
        SELECT len(embedding) AS length FROM usable GROUP BY ALL ORDER BY count(*) DESC, length LIMIT 1
    )
),
distances AS (
    SELECT query.vec_id AS query_id, other.vec_id, bit_count(xor(query.code, other.code)) AS distance
    FROM codes AS query JOIN codes AS other ON other.vec_id <> query.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id)::INTEGER AS rank,
    vec_id,
    distance::INTEGER AS distance
FROM distances
QUALIFY rank <= 10
