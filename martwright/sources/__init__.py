"""Data sources: exported Parquet tables, the upload journal and CSV files in the landing folder."""
