"""Preparing crawled text for language-model training.

Each module holds one operator as functions over DataFrames; ``queries``
applies them to a folder of tables.  Operators keep the columns they are
given, take the names of the columns they read as arguments and write what
they reuse to the shared folder named by ``spark.checkpoint.dir``.
"""
