"""Jobs and reports, one package per subject area.

In each package, the transformation modules take and return DataFrames or stored tables, ``queries`` binds them to
the tables in a data directory as functions of ``(spark, data_dir)``, and ``sql`` provides the equivalent SQL.
"""
