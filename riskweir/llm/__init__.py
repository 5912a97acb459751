"""Text preparation for language model training: cleaning, scoring, mixing, formatting and sharding.

All operators follow these conventions:

- Null text is treated as empty, and text is never truncated. Task memory scales with the longest text processed,
  not with the size of the corpus or of any group in it.
- IDs are integers. They may be null or duplicated; every input row still gets its own result.
- Empty input produces empty output.
- Other input columns are never read. An output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need numpy, pandas and pyarrow but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
