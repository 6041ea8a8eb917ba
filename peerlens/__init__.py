"""peerlens: account profiling and look-alike search on Apache Spark.

The library cleans a hiring platform's raw client-account tables, rolls
sub-accounts up into their top-level accounts, turns each profile into a
feature vector, learns compact embeddings with an autoencoder trained across
Spark partitions, and answers "which accounts are most like this one?" by
exact (or approximate) cosine similarity, for one account or for all.

Every step is a function from DataFrames to a DataFrame, so Catalyst sees one
logical plan per job and can prune columns, push filters into the scans and
reuse the ``account_id`` partitioning across the joins.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
