SELECT * REPLACE (if(categories = [], '', array_to_string(categories, '|')) AS categories) FROM {{_history_entries}}
