"""Classifiers with the project's saved settings, as MLlib estimators on a ``features`` vector."""
