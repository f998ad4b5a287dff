"""Jobs: runnable plans of the form ``job(spark, data_dir, **parameters) -> DataFrame``.

``data_dir`` is a folder holding the newslake tables as ``<name>.parquet``.
Jobs that answer a question are lazy; jobs that write run their writes and
return the rows they appended or the table they produced.
"""
