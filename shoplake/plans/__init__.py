"""Jobs: each reads the shop tables of one folder, runs operators and returns (and where the
job's purpose is a new table, also writes) the result.  Every job takes ``(spark, base)``, where
``base`` is the folder holding ``<table>.parquet``."""
