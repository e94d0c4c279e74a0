"""Operators that prepare text corpora for language-model training.

Each module holds one operator over ``documents`` (``doc_id``, ``text``, ...), ``embeddings``
or ``conversations``, and the thin query that applies it to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job: executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
