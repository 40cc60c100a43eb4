"""Corpus preprocessing for language model training: cleaning, deduplication and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they handle edge cases as follows:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
- Texts are never truncated.
- A null ``doc_id`` is preserved and sorts last. Rows with the same ID but different texts are
  distinct documents, ordered by a hash of the text.
- Duplicate input rows produce duplicate output rows.
- Empty input produces an empty result with the usual schema.
- Other columns are ignored or passed through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
