"""Share a single source scan across sync cycles that would each rebuild most documents."""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import DataFrame

from reelindex.model import DocumentModel
from reelindex.operators.changes import TimeRange
from reelindex.operators.denormalize import denormalize_changed, filter_to_cycle
from reelindex.sources.base import Source
from reelindex.storage.scratch import Materialize


class SharedDocumentBuild:
    """Lazily build the documents for all ``cycles`` (each defined by its time ranges) in one pass.

    The shared result is only reused while the source revision is known to be unchanged, so each cycle
    stores exactly what it would have built on its own.
    """

    def __init__(
        self,
        source: Source,
        model: DocumentModel,
        cycles: Sequence[Mapping[str, TimeRange]],
        keep: Materialize,
    ) -> None:
        self.source = source
        self.model = model
        self.cycles = cycles
        self.keep = keep
        self._documents: DataFrame | None = None
        self._revision: Hashable | None = None

    def documents(self, ranges: Mapping[str, TimeRange]) -> DataFrame | None:
        """Return the ``denormalize_changed`` result for ``ranges``, or ``None`` if the cycle must build its own."""
        if self._documents is None and ranges in self.cycles[:-1]:
            self._build()
        is_built = self._documents is not None and ranges in self.cycles
        if is_built and self.source.revision(self.model.tables) == self._revision:
            return filter_to_cycle(
                self._documents, self.model, self.cycles.index(ranges)
            )
        return None

    def _build(self) -> None:
        # Capture the revision before reading, so changes made during the build are also detected.
        self._revision = self.source.revision(self.model.tables)
        if self._revision is not None:
            tables = self.source.read_all(self.model.tables)
            self._documents = self.keep(
                denormalize_changed(tables, self.model, *self.cycles)
            )
