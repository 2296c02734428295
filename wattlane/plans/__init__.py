"""End-to-end jobs. Each public job takes ``(spark, source_dir)``.

``source_dir`` holds the landed tables as ``<name>.parquet``. Jobs that store
tables write them below the session's shared checkpoint folder
(see :mod:`wattlane.session`).
"""
