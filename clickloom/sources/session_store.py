"""Incrementally updated table of shopper sessions that stays exact however late events arrive."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.domain import SESSION_GAP
from clickloom.functions.times import DAY, floor_div, to_millis
from clickloom.operators.sessions import merge_spans, build_shopper_spans
from clickloom.sources.versioned import Batch, VersionedTable

_SCHEMA = (
    "user_id STRING, session_start BIGINT, session_end BIGINT, event_count BIGINT, view_count BIGINT, "
    "click_count BIGINT, last_arrival TIMESTAMP, end_day BIGINT"
)
_MEASURES = {
    "event_count": F.sum,
    "view_count": F.sum,
    "click_count": F.sum,
    "last_arrival": F.max,
}

# Only days from 1970 through 2099 get a partition, which bounds the partition count even with bad device clocks.
_LAST_DAY = 47_481
# Two sentinel partitions: one for outlier sessions (ending outside that range or spanning more than
# two calendar days) and one for partial sessions that have not been merged yet.
_UNUSUAL, _PIECES = -1, -2
_MAX_PIECE_WRITES = 24


class SessionStore:
    """Sessions partitioned by `end_day`, the epoch day on which they end.

    Outlier sessions have their own partition, so the partitions an event can affect are known without a scan.
    """

    def __init__(self, spark: SparkSession, path: str, gap: timedelta = SESSION_GAP):
        self.table = VersionedTable(
            spark, path, _SCHEMA, ["end_day"], sort_by=("user_id", "session_start")
        )
        self._gap = gap

    def read(self) -> DataFrame:
        """Read the sessions for all events so far. `last_arrival` is the latest arrival time in each session."""
        sessions = self.table.read().drop("end_day")
        return (
            self._merged(sessions)
            if (str(_PIECES),) in self.table.partitions()
            else sessions
        )

    def add(self, events: DataFrame, batch: Batch) -> None:
        """Append a small batch of shopper events as partial sessions, periodically merging them into the stored sessions."""
        if not self.table.partitions() or (str(_PIECES),) in self.table.scattered(
            _MAX_PIECE_WRITES
        ):
            self.merge(events, batch)
        else:
            self.table.append(
                self._merged(self._spans(events)).withColumn("end_day", F.lit(_PIECES)),
                batch,
            )

    def merge(self, events: DataFrame, batch: Batch) -> None:
        """Merge shopper events into the stored sessions, extending or combining sessions as needed.

        Earlier events are never reread, and only partitions with sessions that the new events can
        affect are rewritten. Replaying a committed batch is a no-op.
        """
        if self.table.has(batch):
            return
        spans = self._spans(events)
        unmerged_spans = spans.unionByName(
            self.table.read({(str(_PIECES),)}), allowMissingColumns=True
        )
        candidate_end_day = F.explode(
            F.transform(
                F.sequence(_day("session_start"), _day("session_end") + 1),
                _end_day_partition,
            )
        )
        if day_partitions := self.table.partitions_of(
            unmerged_spans.select(candidate_end_day.alias("end_day"))
        ):
            affected_partitions = day_partitions | {(str(_UNUSUAL),), (str(_PIECES),)}
            merged_df = self._merged(
                self.table.read(affected_partitions).unionByName(
                    spans, allowMissingColumns=True
                )
            )
            is_long_session = _day("session_end") - _day("session_start") > 1
            end_day = F.when(is_long_session, _UNUSUAL).otherwise(
                _end_day_partition(_day("session_end"))
            )
            self.table.replace(
                merged_df.withColumn("end_day", end_day), affected_partitions, batch
            )

    def _spans(self, events: DataFrame) -> DataFrame:
        return build_shopper_spans(events, self._gap).withColumn(
            "last_arrival", F.col("arrival_ts")
        )

    def _merged(self, spans: DataFrame) -> DataFrame:
        return merge_spans(spans, ["user_id"], to_millis(self._gap), **_MEASURES)


def _day(column: str) -> Column:
    return floor_div(column, to_millis(DAY))


def _end_day_partition(day: Column) -> Column:
    return F.when(day.between(0, _LAST_DAY), day).otherwise(_UNUSUAL)
