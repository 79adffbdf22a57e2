"""Operators that turn crawled text into training data for language models.

All operators follow these conventions:

* Documents are rows with an integer ``doc_id`` and a ``text``. Other columns are ignored,
  regardless of their names.
* Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD. Texts are always
  processed in full; task memory scales with the longest text rather than the corpus size.
* Ids may be null or duplicated. Each row is evaluated on its own text and produces its own result row,
  and null ids sort last. The 64-bit ``text_hash`` distinguishes rows that share an id.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
