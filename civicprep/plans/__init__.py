"""Jobs for the housing and shooting datasets, composed from the operators.

Each subpackage implements its logic as functions over DataFrames or paths. Its ``queries`` module binds
them to a directory of tables: a query takes ``(spark, tables)``, runs the job, writes any outputs to
scratch storage, and returns the result.
"""
