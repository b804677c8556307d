"""Operators for preparing text corpora: cleaning, deduplication, tokenising and packing.

Each module holds one operator with a general interface over DataFrames; ``queries``
applies them to the tables of a data folder.
"""
