"""End-to-end jobs. Each takes a SparkSession and the input table directory and returns its result.

Jobs that write intermediate data use a new directory under ``spark.checkpoint.dir``, unless an
explicit `output` is provided.
"""
