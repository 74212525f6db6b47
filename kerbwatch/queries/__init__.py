"""Predefined queries over a data folder, each a function of ``(spark, data_dir)``.

The folder holds the input tables as ``<name>.parquet``. Each query runs the stages it depends on
and returns its result. Batch jobs that persist tables accept an ``output_dir``; all other output
goes to shared scratch space that lasts until the Spark application ends.

The ``sql`` folder holds plain SQL reference implementations that tests use to check exact results.
"""
