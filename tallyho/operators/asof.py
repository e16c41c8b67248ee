"""As-of matching: rows of each entity on its first (or last) qualifying date.

The extreme date per entity comes from a partial/final aggregate; the rows on that date
are then found by an equi-join on (entity, date). Compared with ranking rows in a window,
no task has to sort a whole entity's history, and an entity with a large share of the rows
is handled by the aggregate's map-side combine and AQE's skew-join split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.operators.topk import join_null_safe


def rows_on_extreme_date(df: DataFrame, entity: str, when: str, earliest: bool = True) -> DataFrame:
    """All rows of each ``entity`` dated at its earliest (or latest) ``when``; ties all kept.

    As in SQL, a NULL entity is one group, and an entity with only NULL dates keeps its
    NULL-dated rows (NULL sorts after every date)."""
    pick = F.min(when) if earliest else F.max(when)
    extreme = df.groupBy(entity).agg(pick.alias(when))
    return join_null_safe(df, extreme, [entity, when])
