SELECT * FROM p90
