"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames: language identification, toxicity
scoring, exact, SimHash and embedding near-deduplication, line deduplication, URL
filtering, source mixing, sharding and sequence packing.  ``queries`` applies them to
the tables of a folder.
"""
