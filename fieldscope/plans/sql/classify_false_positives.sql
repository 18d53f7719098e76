SELECT * FROM false_pos
