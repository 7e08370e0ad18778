"""Built-in jobs that run on a directory of input tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take ``out``, the output
directory, which defaults to a new directory on the cluster's shared storage.
"""
