"""Jobs that prepare training text: scoring, matching, deduplication, archives and tokens.

Each module holds one operator with its own parameters and outputs, and a thin job
``job(spark, data_dir)`` that applies it to a stored table.  Nothing else in the
library imports this package.
"""
