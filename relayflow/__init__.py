"""relayflow: store-and-forward message-relay analytics on Spark.

The package turns relay event logs (connection opens, JSON frames, closes) and
receiving-client logs into typed tables: who was connected under which name,
which messages were delivered at once, which waited in a bounded backlog and
which were evicted, and each recipient's deduplicated inbox with its texts and
file attachments.  Every job is a DataFrame (or Structured Streaming) plan.

Layout:
    sources/    fixed-schema readers for the log tables, and the file sinks
    functions/  column expressions: envelope parsing, name cleaning, codecs
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs taking (spark, data_dir)
    streaming/  Structured Streaming versions of the stateful jobs
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions (pandas UDFs, grouped-map functions) to the
# Python workers by value, so executors need no installed copy of it.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
