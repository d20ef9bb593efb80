"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write data also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Pass the same directory again to resume from the state stored there.
"""
