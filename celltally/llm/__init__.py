"""Text corpus preparation for LLM training: filtering, deduplication, mixing and encoding.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. They read only
the columns they reference, so extra columns are safe regardless of name. Null text is treated as
empty, text is never truncated, and empty input produces empty output.
Each operator documents how it handles null ids, ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
