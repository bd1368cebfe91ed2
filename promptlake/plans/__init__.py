"""End-to-end jobs over a folder of Parquet tables, each returning its result DataFrame."""
