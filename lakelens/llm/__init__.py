"""Operators that prepare web text for language-model training.

Each module holds one operator with its own general interface and, where it
reports on a table of the dataset folder, a ``*_job(spark, folder)`` function.
"""
