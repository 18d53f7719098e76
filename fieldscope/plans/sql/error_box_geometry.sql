SELECT * FROM geometry
