WITH mix AS (
    SELECT metro, naics, sum(amount)::DOUBLE AS lent
    FROM current_loans JOIN named_counties USING (state, county)
    WHERE metro IS NOT NULL AND naics IS NOT NULL
    GROUP BY ALL
), norms AS (
    SELECT metro, sqrt(sum(lent * lent)) AS norm FROM mix GROUP BY metro HAVING norm > 0
), products AS (
    SELECT a.metro, b.metro AS peer, sum(a.lent * b.lent) AS dot
    FROM mix a JOIN mix b USING (naics)
    GROUP BY ALL
), cosines AS (
    SELECT a.metro, b.metro AS peer, coalesce(dot, 0) / (a.norm * b.norm) AS cosine
    FROM norms a
    JOIN norms b ON a.metro <> b.metro
    LEFT JOIN products p ON p.metro = a.metro AND p.peer = b.metro
)
SELECT metro,
    (row_number() OVER (PARTITION BY metro ORDER BY round(cosine, 9) DESC, peer))::INT AS peer_rank,
    peer, cosine
FROM cosines
QUALIFY peer_rank <= 5
