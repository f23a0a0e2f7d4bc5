"""Training data preparation for language models: corpus cleaning, deduplication and mixing.

Documents are rows with ``doc_id`` and ``text`` columns. Operators that annotate documents preserve
the other input columns, overwriting any that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
