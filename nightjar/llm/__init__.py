"""Corpus operators for preparing training text: filters, de-duplication, mixing, packing, archives.

Each module holds one operator with its own interface; ``queries`` applies every operator to a
whole tables folder. Nothing else in the package imports from here.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the functions of this subpackage with them: executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
