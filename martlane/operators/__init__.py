"""DataFrame-to-DataFrame operators: rollups, merge, quality checks, analytics."""
