-- Every category listed on a loaded line, in order, with the id that its name has or gets.
WITH mention AS (
    SELECT row_number() OVER (ORDER BY product_id, place) AS position, *, strip_accents(lower(name)) AS name_key
    FROM (
        SELECT id AS product_id, upload_id, generate_subscripts(string_split(categories, '|'), 1) AS place,
               unnest(string_split(categories, '|')) AS name
        FROM {{_loaded_lines}}
    )
),
looked_up AS (
    SELECT *, min(position) OVER (PARTITION BY name_key) AS first_position,
           (SELECT min(c.id) FROM category c WHERE strip_accents(lower(c.name)) = name_key) AS stored_id
    FROM mention
)
SELECT *, coalesce(stored_id, (SELECT coalesce(max(id), 0) FROM category)
                              + dense_rank() OVER (PARTITION BY stored_id ORDER BY first_position)) AS category_id
FROM looked_up
