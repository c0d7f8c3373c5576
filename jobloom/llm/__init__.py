"""Text corpus preparation for language model training.

Operators take and return DataFrames. Unless documented otherwise, they preserve all input rows and
columns, and added columns overwrite existing columns of the same name. Nothing else in jobloom
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
