"""Spark MLlib models that impute missing registry values or cluster companies.

Each module provides ``train``, which returns a fitted model, ``score``, which applies a model to a DataFrame, and
``evaluate``, which aggregates the scored rows into a single row of metrics.
"""
