"""Operators that turn a text corpus into training data for language models.

They read a documents table with an integer `doc_id` and a `text` column; some also use `lang` and
`source`. Unless an operator documents otherwise:

- It returns one row per input row, so duplicate rows produce duplicate results and empty input
  produces empty output.
- `doc_id` may be duplicated or null. Rows are identified by the combination of id and text.
- Null text is treated as an empty string, and text is never truncated.
- All other columns are ignored, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
