"""Operators that turn a raw text corpus into training data for language models.

Each operator takes a DataFrame of documents with `doc_id` and `text` columns. Unless documented otherwise:

- null text is treated as empty, invalid UTF-8 is replaced with U+FFFD, and text is never truncated;
- each input row produces one output row, including duplicates and rows with a null `doc_id`;
- empty input produces empty output;
- other columns are ignored regardless of name. Those listed in `keep` are passed through to the output.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task closure, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
