"""Label and prediction codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetcast.config import MAINTENANCE, NON_MAINTENANCE


def label_from_flag(positive: Column) -> Column:
    """``Maintenance`` where ``positive`` is true, else ``NonMaintenance``."""
    return F.when(positive, F.lit(MAINTENANCE)).otherwise(F.lit(NON_MAINTENANCE))


def encode_label(label: Column | str) -> Column:
    """``NonMaintenance`` -> 0, ``Maintenance`` -> 1, anything else -> NULL.

    A fixed code, not one that depends on class frequency.
    """
    c = F.col(label) if isinstance(label, str) else label
    return (
        F.when(c == F.lit(NON_MAINTENANCE), F.lit(0))
        .when(c == F.lit(MAINTENANCE), F.lit(1))
        .cast("int")
    )


def decode_prediction(prediction: Column | str) -> Column:
    """A numeric prediction as a class name: 0 is ``NonMaintenance``."""
    c = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        c == 0, F.lit(NON_MAINTENANCE)
    ).otherwise(F.lit(MAINTENANCE))
