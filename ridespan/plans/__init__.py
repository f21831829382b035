"""Predefined jobs and reports over a data folder; each is a function of ``(spark, data_dir)``."""
