"""Predefined plans: functions that take (spark, data_dir) and run one job or report on a directory of input feeds.

Plans write any tables to a new directory under ``spark.checkpoint.dir`` and never modify their input.
"""
