WITH examined AS (
    SELECT *,
           CASE WHEN texts[1] IS NOT NULL AND ids[1] IS NULL THEN 'event_id'
                WHEN texts[2] IS NOT NULL AND ids[2] IS NULL THEN 'user_id'
                WHEN texts[4] IS NOT NULL AND ids[4] IS NULL THEN 'product_id'
                WHEN texts[5] IS NOT NULL AND numbers[5] IS NULL THEN 'amount'
                WHEN texts[6] IS NOT NULL AND times[6] IS NULL THEN 'event_time' END AS malformed,
           CASE WHEN NOT header_ok THEN 'bad_header'
                WHEN len(fields) <> 6 THEN 'field_count'
                WHEN malformed IS NOT NULL THEN 'bad_value' END AS reason
    FROM event_lines WHERE is_data
)
SELECT file_name, line_no, line_text, reason,
       if(reason = 'bad_value', malformed, NULL) AS bad_column
FROM examined WHERE reason IS NOT NULL
