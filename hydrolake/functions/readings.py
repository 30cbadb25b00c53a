"""Column expressions for an event's status and its five readings."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from hydrolake.schema import READING_COLUMNS, STATUS_COL, STATUS_NORMAL

IS_ALERT_SQL = f"{STATUS_COL} != '{STATUS_NORMAL}'"


def is_alert() -> Column:
    """Check whether the status is not exactly NORMAL. A null status yields null, not an alert."""
    return F.expr(IS_ALERT_SQL)


def alert_count() -> Column:
    """Return an aggregate expression that counts alerts."""
    return F.count_if(is_alert())


def status_count(status: str) -> Column:
    """Return an aggregate expression that counts rows with exactly this status."""
    return F.count_if(F.col(STATUS_COL) == status)


def explode_readings(**builders: Callable[[str], Column]) -> Column:
    """Unpivot the five readings into rows with `reading_name` and one column per builder.

    Each builder is called with the reading's column name.
    """
    return F.inline(
        F.array(
            *(
                F.struct(
                    F.lit(reading).alias("reading_name"),
                    *(build(reading).alias(name) for name, build in builders.items()),
                )
                for reading in READING_COLUMNS
            )
        )
    )
