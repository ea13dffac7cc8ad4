"""Whole jobs. Each reads the tables it needs from a folder of Parquet tables
(``<tables_dir>/<name>.parquet``) and returns its result as a DataFrame."""
