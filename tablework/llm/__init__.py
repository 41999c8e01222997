"""Operators that turn a table of documents into training data for a language model.

A document table has an integer `doc_id` column and a `text` column. Unless documented otherwise, an operator
returns every input row with result columns added, overwrites input columns of the same name, treats null text as
empty, and returns no rows for empty input. `queries` applies each operator to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
