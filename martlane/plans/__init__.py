"""Jobs that read input tables, compose operators and write stored tables.

Every job takes ``(spark, folder)``, where ``folder`` holds the input tables
as ``<name>.parquet``, and returns a DataFrame. Jobs that store tables write
them under a fresh folder below the cluster's shared root
(``spark.checkpoint.dir``).
"""
