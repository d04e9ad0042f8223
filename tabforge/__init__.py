"""tabforge: tabular profiling, feature engineering and binary-classifier selection on Spark.

Every operator is a function from DataFrame to DataFrame, or a ``pyspark.ml`` Estimator/Model
pair when it has fitted state.  Column names are parameters; :mod:`tabforge.sources.manifest`
holds the passenger-manifest layout used by the ready-made jobs.
"""

__version__ = "0.1.0"
