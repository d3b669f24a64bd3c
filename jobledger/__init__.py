"""Keep a history of scraped job adverts and a published table in sync with snapshots."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python helpers used in tasks by value, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
