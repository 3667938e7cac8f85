"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the four raw tables as Parquet
(``clientes``, ``creditos``, ``pagos``, ``eventos_app``).  Jobs that write
tables put them below ``output_dir(spark, tables_dir)``.
"""
