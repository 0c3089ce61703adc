"""Operators that turn a raw text corpus into training data for language models.

Documents are DataFrames with an integer `doc_id` column and a `text` column. Any other columns, regardless of name,
are ignored, or passed through by operators that return documents.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
