"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames of documents or conversations;
``jobs`` applies them to the tables of a folder.
"""
