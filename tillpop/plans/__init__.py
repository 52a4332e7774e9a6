"""Whole jobs: from a folder of tables or a log folder to results and written outputs."""
