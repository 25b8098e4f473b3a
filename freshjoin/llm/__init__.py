"""Operators that turn raw documents and web pages into training data for language models.

Document operators read the ``doc_id`` and ``text`` columns and follow these conventions:

* Null text is treated as empty, and invalid UTF-8 bytes decode to replacement characters.
* A null ``doc_id`` sorts last and stays null in the output.
* Every input row produces an output row, including duplicate rows and duplicate ids.
* Empty input produces an empty result with the usual schema.
* Extra columns do not affect an operator. Reports omit them; operators that add columns to
  their input overwrite existing columns with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
