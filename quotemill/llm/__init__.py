"""Operators that turn a web crawl into training data for language models.

They read the ``doc_id`` and ``text`` columns of a DataFrame (``page_id``, ``url`` and ``html`` for
web pages). Texts are always processed in full, and other columns never affect the result.

The array routines in this package are pickled by value and shipped with each task, so executors need
its third-party dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
