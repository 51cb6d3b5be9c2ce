"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents or pages, with the
job that applies it to a folder of tables at the end of the module.
"""
