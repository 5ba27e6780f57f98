"""Data quality, profiling and regression modelling for flat tables, as PySpark jobs."""

__version__ = "0.1.0"
