"""Co-located bucketed storage of slates and user vectors, for frequently rebuilt examples.

The slates are shuffled once. Later sets of user vectors are joined to them without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from coldslate.embeddings.pooling import with_user_vectors
from coldslate.jobs.workspace import Workspace
from coldslate.operators.examples import attach_user_vectors, build_examples
from coldslate.sources.bucketed import bucketed_by
from coldslate.sources.store import StoredTable


@dataclass(frozen=True)
class ColocatedSplit:
    """One split's prepared slates and user vectors, both bucketed by ``slate_id``.

    Each bucket is read by one task, so set ``buckets`` to a few per core of the reading cluster.
    """

    workspace: Workspace
    split: str
    buckets: int

    def deal(self, raw: DataFrame) -> DataFrame:
        """Repartition slates while raw and much smaller; preparation preserves the partitioning."""
        return raw.repartition(self.buckets, "slate_id")

    def store_slates(
        self, prepared: DataFrame, lineage: Sequence, dealt: bool = False
    ) -> None:
        """Store prepared slates; set ``dealt`` if they were pre-partitioned by :meth:`deal`."""
        table = self._table("slates", dealt)
        self.workspace.stage(table, lambda: prepared, self.buckets, *lineage)

    def store_user_vectors(self, item_vectors: DataFrame, lineage: Sequence) -> None:
        """Pool the stored histories into user vectors, replacing any with a different lineage."""
        slates = self._table("slates")

        def pool() -> DataFrame:
            return with_user_vectors(
                slates.read().select("slate_id", "history_all"), item_vectors
            )

        self.workspace.stage(
            self._table("user_vectors", dealt=True), pool, slates, *lineage
        )

    def slates_with_vectors(self) -> DataFrame:
        """Join the slates to their ``user_embedding`` without a shuffle."""
        vectors = self._table("user_vectors").read().hint("merge")
        return attach_user_vectors(self._table("slates").read(), vectors)

    def examples(self) -> DataFrame:
        """Build one labelled example per impression, with its sequences packed."""
        return build_examples(self.slates_with_vectors(), packed=True)

    def _table(self, name: str, dealt: bool = False) -> StoredTable:
        layout = bucketed_by("slate_id", self.buckets, dealt)
        return self.workspace.table(f"bucketed_{name}_{self.split}", layout)
