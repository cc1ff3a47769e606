SELECT table_name, column_name, count(is_cell) AS row_count,
       count(is_cell) - count(value) AS null_count,
       CASE WHEN is_text THEN count(*) FILTER (value <> trim(value, ' ')) END AS padded_count,
       CASE WHEN is_text THEN min(length(value))::INT END AS min_length,
       CASE WHEN is_text THEN max(length(value))::INT END AS max_length,
       count(DISTINCT value) AS distinct_estimate
FROM {{source_columns}}
LEFT JOIN {{source_cells}} USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
