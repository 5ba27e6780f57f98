"""Predefined jobs for the home-sales tables. Each takes a SparkSession and the directory containing the tables."""
