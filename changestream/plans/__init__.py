"""Named queries: end-to-end jobs over the tables in a data directory.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Intermediate output is written
to new paths in the shared directory. If a query can be expressed in plain SQL, the equivalent ``<name>.sql``
is stored next to its module.
"""
