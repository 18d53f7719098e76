"""fieldscope: Spark DataFrame operators for wheat-head detection data.

The library covers four kinds of work, each as plain functions from DataFrames
to DataFrames that compose with ``DataFrame.transform``:

* dataset preparation: COCO documents to an image manifest, reproducible
  splits and YOLO label files;
* field analytics: detections to per-image head counts, field uniformity,
  yield and revenue estimates;
* detector evaluation: truth boxes against detections, per-image scores,
  model comparison and average precision;
* error forensics: misses and false positives profiled by size, position
  and brightness.

``fieldscope.plans`` holds the ready-made jobs that read a folder of tables;
``fieldscope.operators`` holds the reusable building blocks.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Serialise this package's functions by value into Python tasks, so
    executors need no installed copy of it (``addPyFile`` works as well)."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
