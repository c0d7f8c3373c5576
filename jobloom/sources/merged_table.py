"""Upserts on plain Parquet, for environments without a table format that supports MERGE."""

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from jobloom.sources.storage import Folder


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table that stores versioned commits and resolves them with ``combine``.

    ``combine`` reduces rows to one per key and must not depend on how they were grouped before,
    e.g. latest record, sum or minimum. Omit it for an append-only table.

    A merge writes only its own changes, so its cost doesn't grow with the table. Every
    ``fan_in``-th merge also runs tiered compaction, which keeps both the number of folders to read
    and the write amplification logarithmic. A commit becomes visible once its marker exists and is
    then immutable, so an interrupted merge leaves the previous version readable. Concurrent
    writers are not supported.
    """

    folder: Folder
    combine: Callable[[DataFrame], DataFrame] | None = None
    fan_in: int = 8

    def change_count(self) -> int:
        """Return the number of commits, using binary search to avoid listing every marker."""
        upper_bound = 1
        while self.has(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2,
            key=lambda version: not self.has(version),
        )

    def has(self, version: int) -> bool:
        return (self.folder / f"commits/{version}").exists()

    def merge(self, updates_df: DataFrame, version: int | None = None) -> DataFrame:
        """Commit updates that have at most one row per key, and return those rows as stored.

        Versions start at 0. Passing ``version`` makes the merge idempotent: a version that is
        already committed is left unchanged.
        """
        version = self.change_count() if version is None else version
        if self.has(version):
            return self.change(version)
        commit_span = range(version, version + 1)
        stored_df = self._segment(commit_span).store(updates_df)
        compacted_span = self._live(version + 1)[-1]
        if compacted_span != commit_span:
            spans_to_compact = [
                span for span in self._live(version) if span.start in compacted_span
            ]
            self._segment(compacted_span).store(
                self._combined([*spans_to_compact, commit_span])
            )
        self.folder.mark(f"commits/{version}")
        return stored_df

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._combined(self._live(self.change_count()))

    def change(self, version: int) -> DataFrame:
        """Read the rows of a single commit."""
        return self._scan([range(version, version + 1)])

    def before(self, version: int) -> DataFrame:
        """Read the rows stored before ``version``, uncombined so callers can filter by key first."""
        return self._scan(self._live(version))

    def superseded_paths(self) -> list[str]:
        """List folders that neither a new reader nor a restart needs, for a retention job to expire."""
        latest_version = max(self.change_count() - 1, 0)
        live_spans = [*self._live(latest_version), *self._live(latest_version + 1)]
        spans = (
            range(*map(int, name.split("-")[1:]))
            for name in self.folder.names("changes-*")
        )
        return [
            self._segment(s).path
            for s in spans
            if s.stop <= latest_version and s not in live_spans
        ]

    def _live(self, num_commits: int) -> list[range]:
        """Return the segments for the first ``num_commits`` commits, sized in powers of ``fan_in``."""
        spans, start = [], 0
        while start < num_commits:
            size = 1
            while start + size * self.fan_in <= num_commits:
                size *= self.fan_in
            spans.append(range(start, start + size))
            start += size
        return spans

    def _segment(self, span: range) -> Folder:
        return self.folder / f"changes-{span.start}-{span.stop}"

    def _scan(self, spans: list[range]) -> DataFrame:
        if not spans:
            raise FileNotFoundError(
                f"nothing has been merged into {self.folder.path} yet"
            )
        return self.folder.spark.read.parquet(
            *[self._segment(span).path for span in spans]
        )

    def _combined(self, spans: list[range]) -> DataFrame:
        df = self._scan(spans)
        return self.combine(df) if self.combine and len(spans) > 1 else df
