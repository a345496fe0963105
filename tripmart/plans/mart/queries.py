"""Jobs that build the anti-fraud mart from a directory of tables.

Each job writes to ``warehouse``, or to a new trial warehouse if none is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmart.errors import ParameterError
from tripmart.plans import defaults
from tripmart.plans.mart import rows
from tripmart.sources.tables import ParquetTables, read_table
from tripmart.sources.warehouse import Warehouse

# Insecure placeholder secret, accepted only for trial warehouses.
_TRIAL_SECRET = "trial run"
