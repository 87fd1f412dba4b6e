"""Operators that prepare text for training language models.

Each module holds one operator with a ``DataFrame -> DataFrame`` interface
and a function of ``(spark, folder)`` that applies it to a stored table:
language identification, near-duplicate joins, benchmark decontamination,
secret scans, tokenization, token counts, quality rules, a quality
classifier, sharding and main-text extraction from web pages.
"""
