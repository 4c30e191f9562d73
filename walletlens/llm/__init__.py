"""Operators for preparing language-model training data with Spark.

Each module holds one operator that works on plain DataFrames; ``queries``
applies them to whole tables. Nothing outside this subpackage imports it.
"""
