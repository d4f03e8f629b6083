"""ledgerflow: an incremental food-delivery warehouse on Apache Spark.

Three source systems (a loyalty database, a document store and a paged courier
API) are staged, turned into dimensions and facts with keyed merges and stable
surrogate keys, checked, and summarised into two financial marts: a daily
restaurant settlement and a monthly courier ledger.  Every step is a Spark
DataFrame plan; persisted state lives in versioned Parquet folders.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
