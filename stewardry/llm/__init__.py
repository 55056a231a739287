"""Operators that prepare a text corpus for language model training.

Each takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``; some also read ``lang`` or
``source``. All operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Every row is a separate document, even if its ``doc_id`` is null or the row is a duplicate.
- Extra columns are ignored or passed through, regardless of their names.
- Empty input produces an empty result with the usual schema.
- Ties are broken by row values. Input partitioning only affects the choice among rows with the same id and text.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
