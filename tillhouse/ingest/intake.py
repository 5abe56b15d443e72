"""Plan incremental loads from an append-only delivery log.

Each load is labelled with the log's row count and latest extraction timestamp. The table's commit
history therefore acts as the checkpoint, and a load with no new data is skipped.
"""

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, timestamp_micros, unix_micros

from tillhouse.operators.union import union_with_source
from tillhouse.storage.table import Table

_LOAD_LABEL_PATTERN = re.compile(r"\d+_(\d+)-deliveries-to-(-?\d+)")


@dataclass(frozen=True)
class IncrementalLoad:
    """A planned load: its sequence `number`, commit `label` and `is_new` delivery filter.

    `whole` marks a full refresh, which reads the entire log and overwrites the table. This happens
    on the first load and whenever late-arriving deliveries fall within the range already loaded.
    """

    number: int
    label: str
    is_new: Column
    whole: bool

    def store(self, table: Table, df: DataFrame) -> None:
        """Upsert `df` into the table, or overwrite the table on a full refresh."""
        (table.replace if self.whole else table.write)(df, self.label)


@dataclass(frozen=True)
class LogStats:
    """A log's row `count`, latest timestamp (`last`) and row count `after` each cursor.

    Timestamps are microseconds since the Unix epoch.
    """

    count: int
    last: int | None
    after: Counter[int]


def collect_log_stats(
    logs: Mapping[str, DataFrame], target_tables: Iterable[Table]
) -> dict[str, LogStats]:
    """Collect, in one scan, the per-log stats that `plan_next_load` needs for all target tables."""
    cursors = sorted({_get_load_state(table)[-1] for table in target_tables})
    timestamps = union_with_source(
        {name: log.select("_extracted_at") for name, log in logs.items()}, "log"
    )
    stats_rows = (
        timestamps.groupBy("log").agg(*_log_stats_aggregates(cursors)).collect()
    )
    stats_by_log = {
        name: _build_log_stats(cursors, *values) for name, *values in stats_rows
    }
    return {name: stats_by_log.get(name, LogStats(0, None, Counter())) for name in logs}


def merge_log_stats(log_stats: Sequence[LogStats]) -> LogStats:
    """Combine the stats of several logs."""
    return LogStats(
        sum(stats.count for stats in log_stats),
        max(
            (stats.last for stats in log_stats if stats.last is not None), default=None
        ),
        sum((stats.after for stats in log_stats), Counter()),
    )


def plan_next_load(table: Table, log: DataFrame | LogStats) -> IncrementalLoad | None:
    """Plan the next load of `table` from a log or its stats, or return None if it is up to date."""
    load_count, processed_count, cursor = _get_load_state(table)
    if isinstance(log, DataFrame):
        log = _build_log_stats(
            [cursor], *log.agg(*_log_stats_aggregates([cursor])).first()
        )
    new_count = log.after[cursor]
    full_refresh = log.count - new_count != processed_count
    if not full_refresh and not new_count:
        return None
    label = f"{load_count + 1}_{log.count}-deliveries-to-{log.last or 0}"
    return IncrementalLoad(
        load_count + 1,
        label,
        _is_after_cursor(cursor) | lit(full_refresh),
        full_refresh,
    )


def _get_load_state(table: Table) -> tuple[int, int | None, int]:
    """Return the table's load count, and the delivery count and cursor of its latest load."""
    matches = [
        match
        for commit in table.commits()
        if (match := _LOAD_LABEL_PATTERN.fullmatch(commit.label))
    ]
    processed_count, cursor = map(int, matches[-1].groups()) if matches else (None, 0)
    return len(matches), processed_count, cursor


def _is_after_cursor(cursor: int) -> Column:
    return col("_extracted_at") > timestamp_micros(lit(cursor))


def _log_stats_aggregates(cursors: Sequence[int]) -> list[Column]:
    counts_after = (count_if(_is_after_cursor(cursor)) for cursor in cursors)
    return [F.count("*"), unix_micros(F.max("_extracted_at")), *counts_after]


def _build_log_stats(
    cursors: Sequence[int], count: int, max_timestamp: int | None, *counts_after: int
) -> LogStats:
    return LogStats(
        count, max_timestamp, Counter(dict(zip(cursors, counts_after, strict=True)))
    )
