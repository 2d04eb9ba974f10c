"""Operators that prepare a text corpus for training language models.

All operators follow three conventions. An output column replaces any input column with the same
name, and all other columns pass through unchanged. Ids may be null or duplicated, so a document is
identified by the composite key of id and text. Intermediate tables are written to shared storage,
so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
