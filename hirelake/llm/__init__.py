"""Preparation of text collections for training language models.

Each module holds one operator over a table of documents (or web pages):
near-duplicate joins, repeated-passage removal, quality rules and scores,
language identification, benchmark decontamination, personal data, page text
extraction and source mixing. Operators take and return DataFrames; functions
named ``<operator>_table`` apply one to the tables below a folder.
"""
