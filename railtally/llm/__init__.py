"""Text corpus preparation for language model training.

Nothing else in the library imports this package. Its Python code is pickled by value and shipped
with each task, so executors need numpy, pandas, pyarrow, xxhash and tokenizers installed, but not
the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
