"""End-to-end jobs.  Each public job takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.  Jobs that
must persist a result write it under the shared work folder (see
:func:`cashcast.sources.work_dir`) or under an explicit ``out_path``.
"""
