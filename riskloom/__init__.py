"""riskloom: credit-risk feature engineering, profiling, imputation and model
validation expressed as Spark DataFrame jobs.

Sub-packages:

* ``sources``   - declared schemas, validated ingest, feature store, sinks
* ``functions`` - column-expression helpers (statistics table, safe ratios,
  keyed hashing, normal quantile)
* ``operators`` - generic DataFrame operators (cleaning, encoding, joins,
  aggregation, history windows, profiling, correlation, imputation,
  evaluation, training, selection, clustering)
* ``plans``     - the credit pipelines composed from the operators, each a
  function of ``(spark, source_dir)``
* ``streaming`` - incremental versions of the history roll-ups
"""

__version__ = "0.1.0"
