"""Text corpus operators: deduplication, filtering, fingerprints, tokenisation, packing and scoring."""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so the package needs no installation there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
