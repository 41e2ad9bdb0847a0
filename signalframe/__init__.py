"""signalframe: vibration-signal condition monitoring on Spark.

The package turns raw vibration recordings, spectrogram frames and text
feature tables into typed feature tables, profiles them, compares fault
classes with the healthy class, trains and evaluates classifiers with
MLlib, and scores requests in batch or as a stream.

Modules:

* ``functions`` - Column builders (number parsing, labels, frame statistics,
  request validation).
* ``sources`` - readers and writers for the input tables and files.
* ``operators`` - DataFrame -> DataFrame jobs (profiling, comparisons,
  metrics, signal and frame reports).
* ``models`` - split, scaling, training, saving and scoring.
* ``streaming`` - Structured Streaming versions of the ingest and scoring
  jobs.
* ``plans`` - ready-to-run jobs over a folder of input tables.
"""

__version__ = "0.1.0"


def _pickle_tasks_by_value() -> None:
    # Functions that run inside Python tasks (Arrow batch jobs) are shipped by
    # value, so executors need no copy of this package on their path.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_tasks_by_value()
