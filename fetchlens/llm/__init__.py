"""Operators that turn fetched pages and documents into training data for language models.

All operators follow these conventions:

- Documents require the columns ``doc_id`` (an integer) and ``text``. Null text is treated as empty,
  and text is never truncated.
- Reports return one row per input row, including null ids and duplicate rows, and ignore extra
  columns. Filters return the input columns unchanged, regardless of their names.
- When ties are broken by smallest id, null ids sort last.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
