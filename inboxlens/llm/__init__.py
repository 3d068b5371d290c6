"""Preparation of language-model training data from a table of documents.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies them to a
folder of tables.
"""
