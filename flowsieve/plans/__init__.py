"""End-to-end jobs. Each takes a SparkSession and a table or file directory and returns a result."""
