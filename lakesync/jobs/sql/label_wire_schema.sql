-- The label table's columns with wire type names, all nullable.
SELECT CAST(ordinal_position AS INTEGER) AS position, lower(column_name) AS name,
  CASE WHEN data_type = 'BIGINT' THEN 'bigint' WHEN data_type = 'INTEGER' THEN 'int'
       WHEN data_type = 'VARCHAR' THEN 'string' WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp'
       ELSE lower(replace(data_type, ' ', '')) END AS data_type,
  true AS nullable
FROM information_schema.columns
WHERE table_name = 'label_snapshot' AND column_name NOT LIKE '\_lake\_%' ESCAPE '\'
