"""Corpus preparation for language-model training, as Spark jobs.

Every operator takes and returns DataFrames, works on whole texts of any
length, and gives nulls, empty texts and repeated rows a defined result, which
its docstring states.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so a cluster needs no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
