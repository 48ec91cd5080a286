"""Column roles of the readings table.

A reading is one measurement instant of one batch in one process step.
``seq`` is the export row number and defines file order.
"""

from __future__ import annotations

from pyspark.sql import types as T

SEQ = "seq"
BATCH = "batch"
STEP = "step"
TS = "ts"

# Sensor channels, in table order.
CHANNELS = ("level", "temp_bottom", "temp_top", "temp_reactor", "agitation")
# Lab outcomes: constant within a batch once known.
OUTCOMES = ("impurity_a", "impurity_b", "impurity_c")
TEMPERATURES = ("temp_bottom", "temp_top", "temp_reactor")
DOUBLE_COLUMNS = CHANNELS + OUTCOMES
READING_COLUMNS = (SEQ, BATCH, STEP, TS) + DOUBLE_COLUMNS

READINGS_SCHEMA = T.StructType(
    [
        T.StructField(SEQ, T.LongType()),
        T.StructField(BATCH, T.StringType()),
        T.StructField(STEP, T.StringType()),
        T.StructField(TS, T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in DOUBLE_COLUMNS]
)

# Reference batch used by the deviation analyses.
REFERENCE_BATCH = "VAL-24-0001"
