"""Share-of-wallet ratio and its quality flags.

A share is undefined (null) unless its denominator is positive, and it is never
clipped: returns can push it below 0 or above 1, which the flags record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def guarded_share(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double when the denominator is positive, else null.

    Money is summed as exact decimals; it becomes a double only here.
    """
    return F.when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def share_flags(total: Column, focal: Column, share: Column) -> dict[str, Column]:
    """The four flags of a share, never null.

    ``is_abc_return_dominated``: focal spend below zero.
    ``is_cross_channel_return_skewed``: focal spend above a positive total.
    ``use_for_bounded_features``: positive total and neither of the above.
    ``sow_out_of_bounds``: share below 0 or above 1 (false when undefined).
    """
    dominated = F.coalesce(focal < 0, F.lit(False))
    skewed = F.coalesce((focal > total) & (total > 0), F.lit(False))
    bounded = F.coalesce((total > 0) & ~dominated & ~skewed, F.lit(False))
    out_of_bounds = F.coalesce((share < 0) | (share > 1), F.lit(False))
    return {
        "is_abc_return_dominated": dominated,
        "is_cross_channel_return_skewed": skewed,
        "use_for_bounded_features": bounded,
        "sow_out_of_bounds": out_of_bounds,
    }
