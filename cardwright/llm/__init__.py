"""Operators that turn a text corpus into training data for language models.

All operators take documents with ``doc_id`` and ``text`` columns and handle edge cases consistently:

- Null text is treated as an empty string, and text is never truncated.
- A null ``doc_id`` is preserved like any other ID.
- Duplicate rows count once per occurrence, and per-document results have one row per input row.
- Extra columns never affect the result, regardless of their names. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the third-party libraries, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
