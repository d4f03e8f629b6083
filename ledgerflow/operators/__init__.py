"""General operators: keyed merges, surrogate keys, lookups and data-quality checks.

They know nothing about food delivery; the table loads in ``ledgerflow.plans``
compose them.
"""
