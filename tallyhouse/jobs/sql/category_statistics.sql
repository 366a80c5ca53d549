SELECT row_number() OVER (ORDER BY delivered DESC, name) AS position, name, delivered
FROM (
    SELECT name, coalesce(sum(quantity), 0)::BIGINT AS delivered
    FROM {{_category_paths}}
    WHERE status = 'COMPLETE'
    GROUP BY name
    UNION ALL
    SELECT * FROM {{undelivered_categories}}
)
