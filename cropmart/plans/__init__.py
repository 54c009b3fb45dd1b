"""Job entry points. Each takes ``(spark, input_dir)`` plus options and returns its result with measures as doubles.

``input_dir`` is either a directory of ``<table>.parquet`` tables or a warehouse. Jobs that write data also take a
``warehouse_dir``; if it is omitted, they create a new warehouse in the shared checkpoint directory.
"""
