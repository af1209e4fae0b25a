"""Preparation of language-model training data: filters, near-duplicate removal,
source mixing, tokenising, packing, sharding and vector search.

Each module holds one operator over DataFrames; ``quarry.llm.queries`` applies
them to the tables of a data folder. Nothing outside this package imports it.
"""
