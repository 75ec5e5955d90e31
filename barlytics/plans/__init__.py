"""Publishing jobs and one function per query of (spark, tables_dir)."""
