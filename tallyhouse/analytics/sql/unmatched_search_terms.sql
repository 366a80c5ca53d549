WITH asked AS MATERIALIZED (
    SELECT term, count(*) AS searches, count(DISTINCT caller) AS callers, max(ts) AS last_searched,
           '%' || strip_accents(term) || '%' AS pattern
    FROM {{_search_terms}}
    GROUP BY term
),
folded AS MATERIALIZED (SELECT strip_accents(lower(name)) AS name FROM product)
SELECT * EXCLUDE (pattern) FROM asked ANTI JOIN folded ON name LIKE pattern ESCAPE '\'
