SELECT id, name, price, upload_id, line_no FROM {{_loaded_lines}}
