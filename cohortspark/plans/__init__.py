"""Named jobs over a folder of clinical tables.

Each job takes ``(spark, source)``, where ``source`` is the folder holding
one ``<table>.parquet`` per table, and returns a DataFrame.  Reference SQL
constants beside a job state, in DuckDB's dialect over the same tables, what
that job returns; the tests compare the two.
"""
