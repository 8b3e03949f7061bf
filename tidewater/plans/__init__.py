"""End-to-end jobs over a folder of tables.

Every job is a function of ``(spark, folder)`` that reads the tables it needs
from ``folder`` (``<folder>/<table>.parquet``), runs on Spark and returns a
DataFrame. Jobs that must write (silver tables, exports, streams) write under
the shared work folder named by ``spark.checkpoint.dir`` and return what they
wrote, read back. Where a job's result can be stated in SQL, the module keeps
that statement beside it as a constant ending in ``_SQL``: DuckDB SQL over
the same tables, used by the tests as an independent statement of the result.
"""
