"""Generate alerts from a stream of burst flags, with a per-user cooldown."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from changestream.functions.clock import MINUTE

_ALERT_SCHEMA = "user STRING, start BIGINT, user_edit_count BIGINT, alert_no BIGINT, muted_before BIGINT"
_STATE_SCHEMA = "alerts BIGINT, quiet_until BIGINT, muted BIGINT"


def burst_alerts(flags: DataFrame, cooldown_millis: int = 10 * MINUTE) -> DataFrame:
    """Emit an alert for each burst, unless it starts less than ``cooldown_millis`` after the user's last alert.

    Suppression depends on which earlier bursts alerted, so this uses arbitrary stateful processing.
    The state holds three integers per flagged user and never expires, because ``alert_no`` never
    resets. The input has at most one flag per user per minute. Each user's micro-batches must arrive
    in event-time order, which holds when flags are emitted as their windows close.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def generate_alerts(key, pdf_iter, state):
        bursts = np.concatenate(
            [np.column_stack((pdf["start"], pdf["edits"])) for pdf in pdf_iter]
        )
        alert_count, cooldown_end, muted_count = (
            state.get if state.exists else (0, 0, 0)
        )
        alert_rows = []
        for start, edits in sorted(bursts.tolist()):
            if alert_count and start < cooldown_end:
                muted_count += 1
                continue
            alert_rows.append((key[0], start, edits, alert_count + 1, muted_count))
            alert_count = alert_count + 1
            cooldown_end = start + cooldown_millis
            muted_count = 0
        state.update((alert_count, cooldown_end, muted_count))
        if alert_rows:
            yield pd.DataFrame(
                alert_rows,
                columns=[
                    "user",
                    "start",
                    "user_edit_count",
                    "alert_no",
                    "muted_before",
                ],
            )

    bursts = flags.where(F.col("user").isNotNull()).select(
        "user",
        F.unix_millis("window_start").alias("start"),
        F.col("user_edit_count").alias("edits"),
    )
    alerts = bursts.groupBy("user").applyInPandasWithState(
        generate_alerts,
        _ALERT_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return alerts.select(
        "user",
        F.timestamp_millis("start").alias("window_start"),
        "user_edit_count",
        "alert_no",
        "muted_before",
    )
