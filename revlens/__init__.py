"""Distributed product-review analytics on Spark.

The package turns raw review dumps and a category file into a clean review
table, trains a TF-IDF + logistic-regression category classifier and an
item-to-item recommender from a rank-10 factorisation of the rating matrix,
stores and versions both models, and answers classification and basket
requests in batch or as a stream.  Every step is a DataFrame plan; only
model-sized arrays (a few thousand numbers) ever reach the Spark driver.

Layout:

* ``sources``   - table and text-dump readers, staging, model store, registry
* ``functions`` - Column-level helpers (field values, labels, tokens, JSON)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - end-to-end queries over a folder of input tables
* ``streaming`` - Structured Streaming versions of the two request answerers
"""

__all__ = ["session"]
