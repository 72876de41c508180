"""valora: drug-price feature engineering, training and scoring on Spark.

The package is organised by role:

* ``valora.functions`` -- column expressions (text normalization, parsing, hashing).
* ``valora.sources``   -- readers and writers (Parquet tables, CSV, versioned tables, model store).
* ``valora.operators`` -- DataFrame operators and ``pyspark.ml`` stages.
* ``valora.plans``     -- whole batch jobs built from the operators.
* ``valora.streaming`` -- Structured Streaming jobs over the change feed and facts to score.
"""

__version__ = "0.1.0"
