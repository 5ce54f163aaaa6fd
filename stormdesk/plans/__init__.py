"""Jobs: each reads the landed tables of one folder and runs one query plan."""
