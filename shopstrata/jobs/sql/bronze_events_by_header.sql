SELECT file_name, line_no,
       ids[list_position(names, 'event_id')] AS event_id,
       ids[list_position(names, 'user_id')] AS user_id,
       texts[list_position(names, 'event_type')] AS event_type,
       ids[list_position(names, 'product_id')] AS product_id,
       numbers[list_position(names, 'amount')] AS amount,
       times[list_position(names, 'event_time')] AS event_time
FROM event_lines WHERE is_data
