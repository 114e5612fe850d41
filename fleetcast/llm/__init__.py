"""Operators for building language-model training data on Spark.

Each module holds one operator over a table of documents, pages or vectors;
``jobs`` applies them to the tables of a folder.
"""
