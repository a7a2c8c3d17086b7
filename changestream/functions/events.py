"""Column expressions for change events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from changestream.functions.clock import utc_date


def is_bot() -> Column:
    """Return whether ``bot`` is exactly ``'true'``. ``'True'``, ``'1'`` and null are all treated as human."""
    return F.col("bot").eqNullSafe("true")


def author_kind(bot_flag: Column) -> Column:
    """Label the author as ``'Bot'`` or ``'Human'``."""
    return F.when(bot_flag, "Bot").otherwise("Human")


def arrival_day() -> Column:
    """Return the UTC date of ``arrived_at``."""
    return utc_date(F.unix_millis("arrived_at")).alias("arrival_day")


def page_key() -> Column:
    """Build a string join key from ``(namespace, title)`` that matches in equi-joins even if the namespace is null."""
    return F.concat(
        F.coalesce(F.col("namespace").cast("string"), F.lit("")),
        F.lit(":"),
        F.col("title"),
    )


def page_sort_keys() -> list[Column]:
    """Return the tie-breaking sort keys for pages: title, then namespace with nulls last."""
    return [F.asc("title"), F.asc_nulls_last("namespace")]
