"""Text corpus preprocessing for language model training.

A corpus is a DataFrame with ``doc_id`` (long) and ``text`` (string) columns. Operators that return
corpus rows preserve any other columns; added columns overwrite existing ones of the same name.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
