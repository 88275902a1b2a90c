"""Job entry points. Each takes a Spark session and a path and returns a DataFrame.

``data_dir`` is a directory of ``<table>.parquet`` or a location that another job published to. Jobs
that write take a ``location``, which defaults to a new directory under ``spark.checkpoint.dir``.
Jobs that compare sheets with stored tables read the latter from ``stored_dir`` if it is given.

Each module has a companion ``<module>_sql`` with reference queries in plain DuckDB SQL, written
independently of the Spark plans. The tests compare their results.
"""
