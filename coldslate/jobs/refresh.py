"""Full refresh of the published dataset after a catalogue delivery.

Every slate is prepared and reported. :mod:`.deliver` is the incremental, index-based equivalent.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, sha2, struct, to_json, when

from coldslate.defaults import TARGET_CATEGORY
from coldslate.jobs.prepare import store_vocabularies
from coldslate.jobs.workspace import Workspace
from coldslate.operators.catalogue import main_catalogue, merge_delivery
from coldslate.operators.cold_start import SIDE_DATA_COLUMNS, prepare_slates
from coldslate.operators.frames import union_with_label
from coldslate.operators.slates import pack_sequences
from coldslate.runtime import (
    checkpoint,
    map_concurrently,
    run_concurrently,
    write_scratch_table,
)

# The columns of a prepared slate that depend on the catalogue.
DERIVED_COLUMNS = ("history", "impressions", *SIDE_DATA_COLUMNS)


def refresh_dataset(
    workspace: Workspace,
    slates: Mapping[str, DataFrame],
    delivery: DataFrame,
    category: str = TARGET_CATEGORY,
) -> DataFrame:
    """Merge ``delivery`` into the stored catalogue, and prepare the raw ``slates`` against it.

    Returns every slate that is prepared before or after, with its new values and an ``outcome`` of
    ``added``, ``removed``, ``changed`` or ``unchanged``. Nothing is published if the delivery has
    no changes. The catalogue is replaced last, so an interrupted refresh is safe to retry.
    """
    raw = union_with_label(slates, "split")
    old_catalogue = workspace.catalogue("auxiliary").read()
    merged = checkpoint(merge_delivery(old_catalogue, delivery))
    after = write_scratch_table(
        prepare_slates(raw, merged, category, details=True), "refreshed"
    )

    def store_split(split: str, origin: str) -> None:
        workspace.slates(split).write(
            after.filter(col("split") == split), [origin, category]
        )

    has_changes = publish_refresh(workspace, merged, slates, store_split, category)
    return _diff_slates(
        (
            prepare_slates(raw, old_catalogue, category, details=True)
            if has_changes
            else after
        ),
        after,
    )


def publish_refresh(
    workspace: Workspace,
    merged: DataFrame,
    splits: Iterable[str],
    store_split: Callable[[str, str], None],
    category: str,
) -> bool:
    """If the merged catalogue has changes, write its downstream tables and then the catalogue.

    ``store_split`` receives a split name and the origin to record. Returns whether it published.
    """
    if merged.filter("outcome != 'unchanged'").isEmpty():
        return False
    catalogue = merged.drop("outcome")
    table = workspace.catalogue("auxiliary")
    origin = f"refresh of {table.current()}"
    run_concurrently(
        workspace.spark,
        lambda: map_concurrently(
            workspace.spark, lambda split: store_split(split, origin), splits
        ),
        lambda: store_vocabularies(
            replace(workspace, overwrite=True), catalogue, category, origin
        ),
        lambda: workspace.catalogue("main").write(
            main_catalogue(catalogue, category), [origin]
        ),
    )
    table.write(catalogue, [origin])
    return True


def _diff_slates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each slate's change, joining only the keys and digests of the ``before`` rows.

    The digests are the build side of a shuffle hash join, which avoids sorting wide ``after`` rows.
    """
    join_keys = ["split", "slate_id"]
    digest = sha2(to_json(struct(*DERIVED_COLUMNS)), 256)
    old_digests = pack_sequences(before).select(*join_keys, digest.alias("earlier"))
    new_slates = pack_sequences(after).select(
        *join_keys, *DERIVED_COLUMNS, digest.alias("later")
    )
    outcome = (
        when(isnull("earlier"), "added")
        .when(isnull("later"), "removed")
        .when(col("earlier") != col("later"), "changed")
        .otherwise("unchanged")
    )
    joined = old_digests.hint("shuffle_hash").join(new_slates, join_keys, "full")
    return joined.select(*join_keys, outcome.alias("outcome"), *DERIVED_COLUMNS)
