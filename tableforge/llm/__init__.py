"""Preparation of text corpora for language-model training: archives, filters, deduplication, mixing, tokens.

Every operator takes and returns DataFrames; ``jobs`` applies them to a folder of landed tables.
"""
