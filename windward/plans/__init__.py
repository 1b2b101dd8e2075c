"""Jobs: each reads the tables it needs from a folder and returns its result.

Every job takes ``(spark, root)`` where ``root`` holds one
``<table>.parquet`` per input table.
"""
