"""Operators that prepare text, web pages and embeddings for training language models.

Each module holds one operator that takes DataFrames and returns a DataFrame;
``queries`` applies them to the tables of a data folder.
"""
