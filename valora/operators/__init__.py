"""DataFrame operators and pyspark.ml stages of the price pipeline."""
