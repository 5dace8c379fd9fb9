"""ledgerlift: credit-risk feature engineering, profiling and modelling on Spark.

The package turns a consumer-credit data set (applicants, their external
credits, their earlier loans and the monthly or per-payment histories of
those loans) into one wide feature row per applicant, profiles the tables,
and trains and compares default classifiers by ROC-AUC.

Layout:

* ``sources``   - table readers, declared schemas, ingestion with quarantine
* ``functions`` - Column helpers (guarded ratios, flags, name sanitising)
* ``operators`` - generic DataFrame operators (cleaning, encoding, joins,
  aggregation, exact quantiles, profiling, histograms, ROC-AUC)
* ``plans``     - the credit domain: feature formulas and rollups
* ``ml``        - splits, preprocessing, MLlib model families, tuning
* ``streaming`` - incremental versions of the rollups
* ``jobs``      - entry points taking ``(spark, tables_dir)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
