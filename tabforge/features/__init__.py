"""Fitted feature stages as ``pyspark.ml`` Estimator / Model pairs.

Fitting runs a few aggregate jobs and keeps only statistics (medians, modes, vocabularies, bin
edges, moments); transforming is a single projection with those statistics inlined as literals,
so it needs no join and works on batch and streaming DataFrames alike.
"""
