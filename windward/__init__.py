"""windward: a PySpark engine for race leaderboard snapshots.

Leaderboard workbooks published every few hours are fetched, decoded,
cut into 20 display strings per boat (bronze) and typed into a Parquet
time series (silver).  Everything here is a function over DataFrames or
Columns that takes the caller's SparkSession; paths are always arguments.
"""

__version__ = "0.1.0"
