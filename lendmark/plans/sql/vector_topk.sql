WITH usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(embedding) = 64
        AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), means AS (
    SELECT label, place, avg(vector[place]) AS mean
    FROM usable, range(1, 65) places(place)
    WHERE label IS NOT NULL
    GROUP BY ALL
), queries AS (
    SELECT label, list(mean ORDER BY place) AS vector
    FROM means GROUP BY label HAVING bool_or(mean <> 0)
), cosines AS (
    SELECT q.label, vec_id, list_cosine_similarity(q.vector, u.vector) AS cosine
    FROM queries q, usable u
)
SELECT label,
    (row_number() OVER (PARTITION BY label ORDER BY round(cosine, 9) DESC, vec_id))::INT
        AS neighbor_rank,
    vec_id, cosine
FROM cosines
QUALIFY neighbor_rank <= 10
