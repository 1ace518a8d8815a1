"""Incremental ingestion of catalogue and log deliveries, preparing only the affected slates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from coldslate.defaults import SPLITS, TARGET_CATEGORY
from coldslate.jobs.prepare import RawLogs
from coldslate.jobs.refresh import publish_refresh
from coldslate.jobs.workspace import Workspace
from coldslate.operators.catalogue import merge_delivery
from coldslate.operators.cold_start import prepare_slates
from coldslate.operators.frames import union_with_label
from coldslate.operators.joins import join_table
from coldslate.operators.slate_index import SLATE_KEY, SlateIndex, changed_items
from coldslate.operators.slates import pack_sequences
from coldslate.runtime import map_concurrently, run_concurrently, write_scratch_table
from coldslate.sources.tsv import PACKED_SLATES_TSV


def index_slates(
    workspace: Workspace, logs: RawLogs, buckets: int | None = None
) -> SlateIndex:
    """Build and store the slate index, so deliveries can be applied without the raw logs."""
    index_store = workspace.slate_index()
    lineage = [logs.origin, buckets]
    if workspace.overwrite or not index_store.is_fresh(lineage):
        with index_store.new_version(lineage) as folder:
            SlateIndex.build(union_with_label(logs.slates, "split"), folder, buckets)
    return SlateIndex.open(workspace.spark, index_store.current())


def apply_delivery(
    workspace: Workspace, delivery: DataFrame, category: str = TARGET_CATEGORY
) -> DataFrame:
    """Update the published, indexed dataset to match a full run on the merged catalogue.

    Returns each affected slate with its counts from the index, and whether it is in the dataset
    before and after. All other slates are copied as text, and splits with no affected slates are
    not rewritten. The catalogue is replaced last, so an interrupted run is safe to retry.
    Reapplying a completed delivery is a no-op.
    """
    spark = workspace.spark
    old_catalogue = workspace.catalogue("auxiliary").read()
    index = SlateIndex.open(spark, workspace.slate_index().current())
    merged, changed = run_concurrently(
        spark,
        lambda: write_scratch_table(merge_delivery(old_catalogue, delivery), "merged"),
        lambda: write_scratch_table(
            changed_items(old_catalogue, delivery, category), "changed"
        ),
    )
    affected = write_scratch_table(index.touched_by(changed), "touched")
    raw = write_scratch_table(index.slates(affected), "touched-slates")
    after = write_scratch_table(prepare_slates(raw, merged, category), "prepared-again")

    def update_split(split: str, origin: str) -> None:
        _replace_slates(workspace, split, affected, after, [origin, category])

    publish_refresh(workspace, merged, SPLITS, update_split, category)
    snapshots = {
        "prepared_before": prepare_slates(raw, old_catalogue, category),
        "prepared_after": after,
    }
    report = affected
    for name, slates in snapshots.items():
        present_keys = slates.select(*SLATE_KEY, lit(True).alias(name))
        report = report.join(present_keys, list(SLATE_KEY), "left")
    return report.fillna(False)


def append_slates(
    workspace: Workspace,
    slates: Mapping[str, DataFrame],
    category: str = TARGET_CATEGORY,
) -> DataFrame:
    """Append raw ``slates`` for one or more splits to the published dataset and its index.

    Returns the ``outcome`` of each distinct slate: ``known`` for a duplicate of an indexed key,
    otherwise ``added`` or ``dropped`` by preparation against the stored catalogue. Exports may
    therefore overlap. Dropped slates are still indexed, so later deliveries can find them.
    The index is extended last, so an interrupted run is safe to retry.
    """
    if not slates or not set(slates) <= set(SPLITS):
        raise ValueError(
            f"give the slates of at least one of {SPLITS}, and of no other split"
        )
    spark = workspace.spark
    index_store = workspace.slate_index()
    index = SlateIndex.open(spark, index_store.current())
    incoming = write_scratch_table(
        index.mark_known(union_with_label(slates, "split")), "arrived"
    )
    new = incoming.filter("NOT known").drop("known")
    catalogue = workspace.catalogue("auxiliary")
    prepared = write_scratch_table(
        prepare_slates(new, catalogue.read(), category), "prepared"
    )

    lineage = [f"slates added to {index.folder}", category]
    map_concurrently(
        spark,
        lambda split: _replace_slates(workspace, split, new, prepared, lineage),
        slates,
    )
    if not new.isEmpty():
        with index_store.new_version(lineage) as folder:
            index.extend(new, folder)

    added = prepared.select(*SLATE_KEY, lit(True).alias("kept"))
    outcome = (
        when(col("known"), "known").when(col("kept"), "added").otherwise("dropped")
    )
    return incoming.join(added, list(SLATE_KEY), "left").select(
        *SLATE_KEY, outcome.alias("outcome")
    )


def _replace_slates(
    workspace: Workspace,
    split: str,
    keys: DataFrame,
    prepared: DataFrame,
    lineage: Sequence,
) -> None:
    """Delete a split's stored slates that match ``keys`` and insert its ``prepared`` slates."""
    keys, prepared = (
        df.filter(df.split == split).drop("split") for df in (keys, prepared)
    )
    table = workspace.slates(split, PACKED_SLATES_TSV)
    updates = pack_sequences(prepared)
    if table.latest() is None:
        table.write(updates, lineage)
    elif not keys.isEmpty():
        unchanged = join_table(
            table.read(), keys.select("slate_id"), ["slate_id"], "anti"
        )
        table.write(unchanged.unionByName(updates), lineage)
