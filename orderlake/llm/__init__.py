"""Operators that prepare text corpora for training language models.

Most take documents with `doc_id`, `text`, `lang` and `source`. They read only their documented
columns, so extra columns can have any name. Operators that return whole documents pass extra columns
through, unless a name collides with a column they add. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
