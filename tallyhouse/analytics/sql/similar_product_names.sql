WITH piece AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS pieces
    FROM (
        SELECT DISTINCT id, substr(tidy, unnest(range(1, length(tidy) - 1)), 3) AS piece
        FROM (SELECT id, trim(regexp_replace(lower(name), ' +', ' ', 'g'), ' ') AS tidy FROM product)
    )
)
SELECT a.id AS product_a, b.id AS product_b, count(*) / (a.pieces + b.pieces - count(*)) AS similarity
FROM piece a JOIN piece b ON a.piece = b.piece AND a.id < b.id
GROUP BY a.id, b.id, a.pieces, b.pieces
HAVING count(*) * 5 >= (a.pieces + b.pieces - count(*)) * 4
