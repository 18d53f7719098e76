SELECT image_path, flight_id, field_id, captured_at, uploaded_at, width, height, size_bytes,
       CAST(floor((epoch_us(uploaded_at) - epoch_us(captured_at)) / 1000000) AS BIGINT) AS delay_s
FROM (SELECT DISTINCT ON (image_path) * FROM flight_images)
WHERE field_id IN (SELECT field_id FROM fields)
