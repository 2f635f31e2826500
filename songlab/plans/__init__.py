"""Batch jobs and reports, composed from the sources and operators.

Functions named ``run_*`` are jobs: they take input and output paths and write tables. The other
public functions take ``(spark, data_dir)``, read the catalogue tables in that folder and return a
DataFrame; any files they write go to a scratch folder that exists for the application's lifetime.
Each ``*_sql`` module holds DuckDB reference queries used to test the corresponding Spark module.
"""
