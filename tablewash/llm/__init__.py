"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its task code is pickled by value and shipped with
each job, so executors only need the third-party dependencies installed.
"""

import sys

from pyspark import cloudpickle

from tablewash.functions import quoting

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(quoting)
