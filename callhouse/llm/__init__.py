"""Operators that turn raw documents and web pages into training data for language models.

Nothing else in the library depends on this package. All operators share these conventions:

- Null text is treated as empty unless documented otherwise, and text is never truncated on read.
- Added columns overwrite input columns with the same names; all other columns are preserved.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written to the shared directory set in `spark.checkpoint.dir`.
- Operators that use Python set a small Arrow batch size unless the session already configures one.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
