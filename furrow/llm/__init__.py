"""Text corpus preprocessing for language-model training. Nothing else in Furrow depends on this package.

Operators take DataFrames and the names of the columns to use. Those that add columns
overwrite any input column of the same name and pass all others through. ``queries``
applies each operator to the tables in a data directory.
"""
