"""Training-data operators over tables of documents, web pages and benchmark items.

Every operator takes DataFrames and returns DataFrames; the modules can be used
one by one. Their Python functions are pickled by value, so executors need
numpy, pyarrow and, where text is tokenised, tiktoken and tokenizers, but not
this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
