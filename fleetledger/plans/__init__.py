"""Batch jobs, organized as one package per subject area.

Each package has modules of plain DataFrame transformations and a ``queries`` module that runs them on a
directory of input tables. Its ``sql`` directory specifies each query's result, where expressible in SQL.
"""
