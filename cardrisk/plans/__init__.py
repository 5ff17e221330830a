"""Whole jobs composed from operators, each a function of (spark, data_dir)."""
