"""Operators that turn crawled pages and documents into training data for language models.

Documents have `doc_id`, `text`, `lang` and `source` columns; pages have `page_id`, `url` and
`html`. Words are delimited by ASCII whitespace (space and U+0009 to U+000D). Nothing else
in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
