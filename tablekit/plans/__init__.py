"""Jobs over the airline operations data: each takes ``(spark, root)`` where ``root``
is the folder holding the Parquet tables, and returns a DataFrame."""
