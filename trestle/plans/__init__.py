"""Named jobs over a folder of input tables. Each job is a function of (spark, table_dir)."""
