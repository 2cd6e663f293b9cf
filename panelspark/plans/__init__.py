"""Jobs: each reads its tables from a folder, runs the operators and returns (or writes) its result.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet file per table.
"""
