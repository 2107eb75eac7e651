"""Operators that turn web pages and documents into training data for language models.

Documents are tables with `doc_id` and `text`; pages have `page_id`, `url` and `html`. Unless an
operator says otherwise:

* null text is treated as empty, and a null id is passed through like any other;
* every input row produces one output row, so duplicates are preserved;
* other columns are ignored, whatever their names;
* an empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
