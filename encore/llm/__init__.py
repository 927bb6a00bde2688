"""Operators for preparing large text corpora for language-model training.

Each module holds one operator as DataFrame in, DataFrame out; ``jobs`` applies them to a folder
of tables. Task-side functions travel with the job, so executors need only the third-party
libraries.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
