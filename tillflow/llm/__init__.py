"""Text corpus preparation for language model training.

Nothing else in the library depends on this subpackage. Its operators take and return DataFrames;
``queries`` applies each of them to the tables in a data directory.
"""
