"""Preparation of training text for language models, as Spark operators.

Each module holds one operator. Operators take DataFrames and column names,
and either append one column to their input or return a table keyed by id.
``queries`` applies them to a folder of tables with production settings.
"""
