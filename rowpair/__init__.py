"""rowpair: pair the rows of two CSV folders on a discovered key, on Spark.

The package reads folders of CSV files as raw lines, discovers each folder's
header and the join column the two folders share, keys every line by that
column, gives each left line one uniformly drawn right line of the same key,
and writes the combined lines. Each step is also a DataFrame operator of its
own, and reports over a whole landing zone explain what the job will do.
"""

__version__ = "0.1.0"
