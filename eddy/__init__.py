"""eddy: stream analytics written as Spark DataFrame jobs.

Every job is a plain function from DataFrames to a DataFrame, so the same
logic runs over a table in batch or, where Spark allows, over a stream.
"""

__version__ = "0.1.0"
