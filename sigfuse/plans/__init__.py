"""Jobs: compositions of sources and operators, one function per query.

Every job takes ``(spark, base_dir, ...)`` where ``base_dir`` holds the
Parquet tables, and returns a DataFrame.  Jobs that publish tables write
them beneath the shared checkpoint folder and return what they wrote.
"""
