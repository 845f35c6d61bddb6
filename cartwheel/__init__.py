"""cartwheel: shopping-behaviour, recommendation, log, text, graph and stream analytics on Spark.

Each job is a plain function from tables to a DataFrame, built from the
DataFrame API so that Catalyst plans it: ``plans`` holds the batch jobs,
``streaming`` the Structured Streaming jobs, ``operators`` the reusable
relational building blocks, ``functions`` column expressions and
``sources`` the readers and writers.
"""

__version__ = "0.1.0"
