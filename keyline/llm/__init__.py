"""Preparing text corpora for training language models.

Each module holds one operator over plain DataFrames; ``corpus_pipeline.py`` chains five of them.
"""
