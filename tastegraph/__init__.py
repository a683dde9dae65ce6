"""tastegraph: collaborative filtering and set similarity on Spark DataFrames.

The library turns a raw table of user-product rating events into

* a clean current-ratings table and a train / hold-out split,
* similar-product pairs found by MinHash banding with exact Jaccard verification,
* rating predictions from user-based and item-based Pearson neighbourhoods and
  from an alternating-least-squares factor model,
* hold-out evaluation (absolute-error histograms, RMSE, fallback counts),

all as lazy DataFrame plans that Catalyst and adaptive query execution
optimise and run distributed.  Sub-packages:

``sources``    table readers, raw CSV line parsing and sorted CSV sinks
``functions``  column expressions (rating validity, Pearson, MinHash, clamps)
``operators``  DataFrame -> DataFrame building blocks
``plans``      end-to-end jobs that read a data folder and return results
``streaming``  Structured Streaming jobs that keep tables current
"""

__version__ = "0.1.0"
