"""Predefined jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write output also take an ``output_dir``, which defaults to scratch space that lasts for the lifetime
of the application. Jobs that use the model trained on historical ratings take a ``model_dir``, so they can
share one fitted model. Each module has a ``*_sql`` counterpart that defines its exact results in DuckDB SQL.
"""
