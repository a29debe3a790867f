"""Training data preparation for language models: extraction, filtering, deduplication and mixing.

Each operator documents its required input columns, usually `doc_id` and `text`. Operators that add
columns pass all others through, regardless of name; an input column with the same name as an output
column is overwritten. Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
