"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames and the job that applies it to a corpus table:
search, deduplication, filtering, formatting, mixing and tokenisation. Operators read any DataFrame
that has the columns they name; extra columns, whatever their names, pass through or are ignored.
"""
