"""Text corpus preprocessing for language-model training.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text``. Nothing
else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
