"""Operators that turn a web crawl into training data for language models.

Nothing else in cartclock imports this subpackage. Its code is pickled by value and shipped with each task, so
executors need the third-party dependencies but not cartclock itself.

Every operator processes full texts of any length, and returns no rows for empty input. Row-wise operators
are column expressions, so duplicate rows get identical results and column names cannot collide.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
