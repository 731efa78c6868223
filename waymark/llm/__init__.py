"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. See ``README.md`` in this directory for an overview.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage's code by value in task closures, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
