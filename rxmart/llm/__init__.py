"""Preparation of text, page and vector collections for language-model training.

Each module holds one operator with a general interface; ``queries`` applies them to whole tables.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry this package's code, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
