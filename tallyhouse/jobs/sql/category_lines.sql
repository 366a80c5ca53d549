SELECT *, count(*) AS links FROM {{_category_paths}} GROUP BY ALL
