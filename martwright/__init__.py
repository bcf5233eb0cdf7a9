"""A layered retail warehouse on Spark: landed CSV files, raw tables, clean tables and a sales mart."""

__version__ = "0.1.0"
