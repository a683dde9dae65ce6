"""DataFrame -> DataFrame building blocks.

``cleaning``        current ratings, invalid rows, load audit, conflicting keys
``split``           requests, training set, overlaps, orphans, cold starts
``profiles``        means, popularity, leave-one-out means, profiles, audiences
``minhash``         MinHash signatures and banded LSH candidates
``similarity``      exact Jaccard joins, top neighbours, precision and recall
``neighborhood``    co-rating rows and Pearson weights for needed pairs
``predict``         user-based, item-based and baseline predictions
``factorization``   ALS with 64-bit id mapping
``evaluation``      scored rows, error histograms, RMSE, comparisons
``ingest``          raw CSV line parsing with reject reasons
"""
