"""Text preprocessing for LLM training: filtering, deduplication, privacy and tokenization.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Unless its own
docstring says otherwise:

- It returns one row per input row, with all input columns plus its result columns. An input column
  with the same name as a result column is overwritten; no other names can collide.
- Null text has no words, and stays null in operators that rewrite text.
- Texts are never truncated, regardless of length.
- "Earlier" means a lower ``doc_id``. Null ids sort last, and a hash of the text breaks ties.
- Rows with the same ``doc_id`` and ``text`` are treated as one document and get the same result.
- Empty input produces empty output with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
