{manifest}
SELECT * FROM manifest
