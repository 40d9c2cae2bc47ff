"""Whole jobs. ``collect`` takes DataFrames and output folders; the ``*_jobs`` modules and
``drops`` run the same work over a folder of Parquet tables, as functions of ``(spark, tables_dir)``.
Beside them, ``<job>.sql`` states in DuckDB SQL what a job returns, where that can be said exactly."""
