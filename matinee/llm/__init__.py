"""Text corpus preparation for language model training: filtering, deduplication, tokenization and packing.

Every operator processes texts in full, regardless of length, and returns an empty result for empty input.
Invalid UTF-8 bytes are decoded as U+FFFD; only web archive payloads preserve them. Each operator's
docstring describes how it handles nulls, duplicate rows and extra columns.

Nothing else in the library depends on this package. Its code is pickled by value and shipped with the
tasks, so executors need its third-party dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
