"""Operators for preparing training corpora of language models.

Each module holds one operator over DataFrames with its own parameters;
`jobs` applies them to a folder of tables.
"""
