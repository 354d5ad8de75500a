"""Ready-to-run jobs: each reads the extracts in a folder and returns its result DataFrame.

Every job takes ``(spark, base)`` where ``base`` is the folder holding one
Parquet file (or folder) per table, plus keyword parameters with the
defaults of :mod:`quotecraft.params`.  Jobs that also write files take an
``out`` folder; without one they write under the session's checkpoint folder.
"""
