"""Join array elements to a lookup table without exploding the arrays.

Exploding a large log into tokens and regrouping them sorts every token, and adds two shuffles
if the table cannot be broadcast. Here each task fetches the entries that its rows reference
from a :class:`.SharedTable`, which avoids both sorting and shuffling.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    count,
    count_distinct,
    lit,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from coldslate.functions.batches import ArrowColumn, list_sizes, to_lists
from coldslate.operators.joins import estimate_row_bytes
from coldslate.operators.shared_table import KEY_HASH, SharedTable, sharing_limit
from coldslate.runtime import estimated_bytes, scratch_folder

# Minimum estimated input size, in bytes and relative to the table, to justify writing the table.
MIN_ROWS_BYTES = 16 * 2**20
MIN_ROWS_SHARE = 0.1

BLOCK_ROWS = 4096


def should_use_element_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> bool:
    """Return whether the input is large and the table is shareable, with unique key hashes."""
    input_bytes = estimated_bytes(rows)
    if (
        input_bytes < MIN_ROWS_BYTES
        or (max_bytes := sharing_limit(rows.sparkSession)) < 0
    ):
        return False
    is_unique = count_distinct(xxhash64(*on)) == count("*")
    table_bytes, is_unique = table.agg(
        coalesce(F.sum(estimate_row_bytes()), lit(0)), is_unique
    ).first()
    return (
        is_unique
        and table_bytes <= max_bytes
        and MIN_ROWS_SHARE * table_bytes <= input_bytes
    )


def join_elements(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    added_fields: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Left-join the structs in array columns. Requires :func:`should_use_element_join` to be true.

    ``added_fields`` maps each array column to the table columns to append to its structs.
    """
    hash_columns = {column: f"{column}_hashes" for column in added_fields}

    def build_output_field(field: StructField) -> StructField:
        if field.name not in added_fields:
            return field
        subfields = [
            *field.dataType.elementType,
            *table.select(*added_fields[field.name]).schema,
        ]
        element_type = StructType([StructField(f.name, f.dataType) for f in subfields])
        return StructField(field.name, ArrayType(element_type))

    def hash_join_key(element: Column) -> Column:
        return xxhash64(*(element[name] for name in on))

    schema = StructType([build_output_field(field) for field in rows.schema])
    arrow_schema = to_arrow_schema(schema)
    shared_table = SharedTable.write(
        table, on, scratch_folder(rows.sparkSession, "lookup")
    )

    def join_block(block: pa.Table, entries: pa.Table) -> pa.Table:
        columns = {name: block[name] for name in arrow_schema.names}
        for name, fields in added_fields.items():
            columns[name] = _join_lists(
                block[name], block[hash_columns[name]], entries, on, fields
            )
        return pa.table(columns).cast(arrow_schema)

    hashed = rows.withColumns(
        {hash_columns[name]: transform(name, hash_join_key) for name in added_fields}
    )
    return hashed.mapInArrow(
        lambda batches: shared_table.map_blocks(
            batches, list(hash_columns.values()), BLOCK_ROWS, join_block
        ),
        schema,
    )


def to_item_structs(ids: Column | str) -> Column:
    """Convert an array of ids to an array of structs with a single ``item_id`` field."""
    return arrays_zip(ids).cast("array<struct<item_id: string>>")


def _join_lists(
    lists: ArrowColumn,
    hashes: ArrowColumn,
    entries: pa.Table,
    on: Sequence[str],
    fields: Sequence[str],
) -> pa.Array:
    elements = pc.list_flatten(lists).combine_chunks()
    indices = pc.index_in(pc.list_flatten(hashes), entries[KEY_HASH].combine_chunks())
    keys_match = reduce(
        pc.and_,
        (pc.equal(elements.field(key), entries[key].take(indices)) for key in on),
    )
    matched = entries.select(list(fields)).take(pc.if_else(keys_match, indices, None))
    values = [
        *elements.flatten(),
        *(column.combine_chunks() for column in matched.columns),
    ]
    names = [*(field.name for field in elements.type), *fields]
    return to_lists(pa.StructArray.from_arrays(values, names), list_sizes(lists))
