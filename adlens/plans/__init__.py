"""Jobs over a folder of tables: each takes (spark, root), reads the tables it
needs from ``root`` and returns the job's result DataFrame."""
