SELECT *
FROM (VALUES (1, NULL, NULL), (2, NULL, 'tea'), (3, 'eclair', NULL), (4, 't_a', 'range'), (5, '100\%', NULL),
             (6, NULL, 'decor')) searches(search_no, name_term, category_term)
