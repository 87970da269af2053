SELECT file_name, texts[1] AS event_id, texts[2] AS user_id, texts[3] AS event_type,
       texts[4] AS product_id, texts[5] AS amount, texts[6] AS event_time
FROM event_lines WHERE is_data
