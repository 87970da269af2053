WITH columns AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS i, unnest(fields) AS column_name
    FROM event_lines WHERE line_no = 1
)
SELECT c.file_name, i AS column_position, column_name, count(texts[i]) AS value_count,
       CASE value_count WHEN 0 THEN 'empty'
                        WHEN count(ids[i]) THEN 'integer'
                        WHEN count(numbers[i]) THEN 'double'
                        WHEN count(times[i]) THEN 'timestamp' ELSE 'string' END AS inferred_kind,
       i > 6 OR inferred_kind NOT IN (
           'empty', ['integer', 'integer', 'string', 'integer', 'double', 'timestamp'][i]
       ) AS drifted
FROM columns c LEFT JOIN (SELECT * FROM event_lines WHERE is_data) USING (file_name)
GROUP BY c.file_name, i, column_name
