"""Corpus preprocessing for language model training: filtering, deduplication and tokenization.

Nothing else in the library depends on this package. Its text operators follow these conventions:

- They read ``doc_id`` and ``text`` and ignore all other columns, regardless of name.
- Null text is treated as an empty string. Rows with a null ``doc_id`` can't be identified and are dropped.
- Rows with the same ``doc_id`` are assumed to be duplicates, and each produces an output row.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
