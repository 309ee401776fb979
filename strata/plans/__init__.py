"""Jobs and named queries.

Each named query is a function ``(spark, base_dir) -> DataFrame`` that
reads the layered order tables stored under ``base_dir`` and answers one
question or runs one job. Jobs that publish tables write them under the
session's shared folder (see :mod:`strata.workspace`) and return what they
wrote, read back from storage.
"""
