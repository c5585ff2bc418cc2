"""Jobs that prepare text for training language models.

Every operator takes DataFrames and column names, reads only the columns it is
told about and names its results itself, so further columns of the input never
clash. ``quarry.llm.jobs`` applies each operator to a folder of tables.

Python code of this package is sent to the executors with each job, so they
need the third-party libraries but not the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
