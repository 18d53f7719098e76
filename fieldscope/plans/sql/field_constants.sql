SELECT * FROM constants
