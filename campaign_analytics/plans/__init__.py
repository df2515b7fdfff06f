"""Jobs: whole runs that read the source tables, check them and write results."""
