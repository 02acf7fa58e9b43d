"""Operators that turn raw documents into training data for language models.

The page, embedding and conversation operators document their own schemas. All others take
DataFrames with the columns ``doc_id`` (an integer) and ``text``, and handle edge cases alike:

- Null text is treated as an empty string.
- "Earlier" means a smaller ``doc_id``, with nulls first. Ties are broken by a checksum of the text.
  Rows with the same ID and text are treated as one document and get the same result.
- Other columns pass through, unless a result column of the same name overwrites them.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
