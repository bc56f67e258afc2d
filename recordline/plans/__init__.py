"""Named jobs that read a folder of tables and return a result DataFrame.

``jobs()`` lists them by name; every job is a function of (spark, folder).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
