"""Preparing text corpora for language-model training, on Spark.

Each module holds one operator (``DataFrame -> DataFrame``, any column names)
and the job that applies it to a folder of tables. Nothing outside this
subpackage depends on it.
"""
