"""Jobs over a folder of landed tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding ``<table>.parquet`` for each landed table.
Jobs whose result is also delivered as files (one headed CSV file, a
partitioned CSV table) write them under the session's shared checkpoint
folder, or under ``out_dir`` when given.
"""
