WITH terms AS (
    SELECT doc_id, lower(unnest(words)) AS term, generate_subscripts(words, 1) - 1 AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[\p{L}\p{Nd}]+') AS words FROM documents)
)
SELECT doc_id, (place // 200)::INT AS chunk_no, term, count(*) AS occurrences,
    min(place % 200)::INT AS first_position
FROM terms
GROUP BY ALL
