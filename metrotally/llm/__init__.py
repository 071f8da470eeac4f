"""Preparation of text for language-model training.

Each module holds one operation on a table of documents, pages or
conversations.  Work that Spark's own functions cannot express runs in Arrow
batches inside tasks; the package's functions travel to the executors by
value, so these need not have it installed.
"""

import sys

from metrotally.workspace import ship_by_value

ship_by_value(sys.modules[__name__])
