SELECT * EXCLUDE (d0) FROM valid
