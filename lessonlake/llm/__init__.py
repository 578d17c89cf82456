"""Preparation of text for training language models: cleaning, deduplication, token work, archives.

Every operator takes DataFrames and keeps its work distributed; nothing else in the
library imports this subpackage.
"""
