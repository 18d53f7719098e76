SELECT image_path, field_id, flight_id, n FROM counts
