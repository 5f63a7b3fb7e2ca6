"""A PySpark taxi-trip data mart that loads CSV files with schema drift into a validated star schema."""

__version__ = "0.1.0"
