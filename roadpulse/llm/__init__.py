"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``, beside any other columns.

- Scoring and filtering: ``quality``, ``toxicity``, ``url_filter``, ``secret_scan``,
  ``decontamination``.
- Deduplication: ``line_dedup``, ``simhash``, ``embedding_dedup``.
- Conversion: ``html_text``, ``bpe``.
- ``queries`` applies each of them to a folder of input tables.

``kernels`` holds the NumPy routines that run inside tasks. Nothing else in the library imports
this package.
"""
