"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

The operators take documents with ``doc_id`` and ``text`` columns and handle edge cases consistently:

- Null text is treated as an empty string, and text is never truncated.
- A null ``doc_id`` is preserved, but never takes precedence over a non-null one.
- A duplicate row counts as another copy of its text.
- An empty input produces an empty result with the usual schema.
- Extra columns are ignored regardless of name, or passed through unchanged by functions that filter rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
