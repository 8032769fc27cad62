"""gapwise: dynamic-gap sessionization of event logs on Apache Spark.

Events are assigned to sessions whose inactivity timeout depends on what
the key has done so far: a check-in stretches the gap, a check-out pulls
the deadline back in.  Tables are sessionized with window functions
(``gapwise.operators.sessionize``); live streams with Structured Streaming
state (``gapwise.streaming``).
"""

import sys

from pyspark import cloudpickle

from gapwise.functions.policy import DEFAULT_POLICY, GapPolicy

# Python code that Spark runs in worker processes (pandas UDFs, streaming
# state processors) is shipped by value, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["GapPolicy", "DEFAULT_POLICY"]
