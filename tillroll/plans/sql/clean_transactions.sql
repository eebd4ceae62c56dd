SELECT * EXCLUDE (total_value) FROM {{valued_lines}}
