"""Jobs over the stored payment tables. Each takes a SparkSession and the folder of the tables."""
