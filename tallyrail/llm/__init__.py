"""Prepare text for training language models: extract, identify, filter, deduplicate, pack and shard.

Each operator takes a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- it preserves all input rows and columns and adds its output columns, overwriting any with the same name;
- null text is treated as empty, and a null or duplicate ``doc_id`` gets no special handling;
- each row is a document, so a repeated row is an exact duplicate;
- text is never truncated, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
