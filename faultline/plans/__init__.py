"""End-to-end jobs over the readings tables. Each job takes a SparkSession and
the folder holding the input tables and returns a DataFrame."""
