"""Named jobs over the raw tables.

Each job is a function ``(spark, root)`` where ``root`` is the folder holding
the raw Parquet tables; it returns the job's result as a DataFrame.  Jobs that
maintain tables, models or streams keep them below ``spark.checkpoint.dir``.
"""
