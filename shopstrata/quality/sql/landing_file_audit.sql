SELECT file_name, header_ok,
       count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (line_no > 1 AND NOT is_data) AS blank_lines,
       count(*) FILTER (is_data AND len(fields) < 6) AS short_lines,
       count(*) FILTER (is_data AND len(fields) > 6) AS long_lines,
       count(*) FILTER (is_data AND line_text = header) AS repeated_headers,
       nullif(min(file_name) OVER (PARTITION BY list(line_text ORDER BY line_no)), file_name)
           AS copy_of
FROM event_lines GROUP BY file_name, header_ok
