"""Jobs: each takes a SparkSession and a data folder holding the Parquet
tables, and returns the job's result as a DataFrame."""
