"""Operators that turn a corpus of documents into training data for language models.

Nothing else in the library depends on this package. Its operators share these conventions:

* Documents are rows with ``doc_id`` and ``text`` columns; a null text is treated as empty.
* Words are delimited by the six ASCII whitespace characters.
* Texts are never truncated, regardless of length.
* Additional columns may have any name. When an operator returns its input rows, its output columns
  overwrite input columns of the same name and all others pass through.
* An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
