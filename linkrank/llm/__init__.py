"""Preparing training text for language models on Spark.

Every operator takes a table of documents (an id and a text column, any other
columns) and returns a DataFrame. :mod:`linkrank.llm.queries` applies each to
a folder of tables.
"""
