SELECT * FROM suppressed
