"""Predefined end-to-end jobs that read a directory of input tables.

Every job is a function of `(spark, data_dir)` that returns a DataFrame. Jobs that write tables also take
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
