"""Ready-made queries: functions of a session and a data folder that return a DataFrame.

Each wires a source to a report or job. Jobs that store something do so under ``root``, by default
a new folder in the cluster's shared scratch space, and return what they stored.

Where SQL can state a query's result, the constant ``NAME_SQL`` beside the function does so in
DuckDB's dialect, over views named after the tables. It is the short, naive definition that the
tests hold the distributed version to.
"""
