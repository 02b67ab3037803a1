"""Streaming sessionization of visitor events.

Spark's ``session_window`` either drops late events or emits every session in every batch. This job
does neither. Each batch writes its own session fragments without reading existing ones, regardless
of how late its events arrive. Fragments are merged on read, so a late event can extend a session or
merge two sessions. Compaction persists the merged result.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import sessions, visits
from tillwise.paths import join_path
from tillwise.schema import FUNNEL_EVENTS_SCHEMA
from tillwise.sources.versioned import VersionedTable
from tillwise.streaming.job import VersionedStreamJob


class FunnelSessions(VersionedStreamJob):
    """Incrementally maintains the output of ``sessions.sessionize_events``."""

    input_schema = FUNNEL_EVENTS_SCHEMA
    id_column = "event_id"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap_minutes: int = sessions.SESSION_GAP_MINUTES,
    ):
        super().__init__(spark, root)
        self._gap_minutes = gap_minutes
        self._totals = VersionedTable(spark, join_path(root, "sessions"))

    def _transform(self, stream: DataFrame) -> DataFrame:
        valid_events = visits.filter_valid_events(stream).drop("customer_id", "country")
        return valid_events.dropDuplicates([self.id_column])

    def _take_in(self, batch: DataFrame, version: int) -> None:
        self._totals.add(
            sessions.build_session_fragments(batch, self._gap_minutes), version
        )

    def _joined(self, fragments: DataFrame) -> DataFrame:
        return sessions.merge_session_fragments(fragments, self._gap_minutes)

    def compact(self) -> None:
        self._totals.compact(self._log.next_version() - 1, self._joined)

    def result(self) -> DataFrame:
        """Return all sessions, including open ones, with their events and furthest funnel stage."""
        return sessions.with_furthest_stage(
            self._joined(self._totals.read(self._log.latest()))
        )
