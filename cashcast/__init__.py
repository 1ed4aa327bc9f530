"""cashcast: invoice payment analytics and probabilistic cash-flow forecasting on Spark.

The package turns an invoice ledger into point-in-time payment history for every
payer and supplier, trains an MLlib model that gives each invoice a distribution
over days-to-pay buckets, scores stored forecasts, and rolls distributions up into
expected and actual cash curves for all suppliers at once.

Layout:

* ``sources``   - table schemas, readers, writers and the shared work folder
* ``functions`` - column expressions (buckets, distributions, calendar, losses)
* ``operators`` - DataFrame -> DataFrame building blocks (versions, history, curves)
* ``plans``     - end-to-end jobs taking ``(spark, data_dir)``
* ``streaming`` - Structured Streaming jobs over ledger loads
"""

__version__ = "0.1.0"
