"""Complete jobs over a folder of workspace tables.

Each public job takes ``(spark, tables_dir)`` and returns a DataFrame.  Jobs
that write outputs put them in a new folder below the cluster's shared
checkpoint folder and return a manifest or the rows read back.
"""
