"""Rentmart: a Spark ETL pipeline that loads rental-property CSV extracts into a star schema."""

__version__ = "0.1.0"
