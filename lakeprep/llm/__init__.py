"""Operators that prepare a text corpus for training language models.

Each takes a documents DataFrame with an integer ``doc_id``, a string ``text`` and any other
columns. All operators process the full text, treat null text as empty, and return an empty
DataFrame for empty input. A task needs enough memory for a few megabytes of text or the longest
document, whichever is larger. Added columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
