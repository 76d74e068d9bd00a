"""Stream-stream join for high-cardinality keys with few rows per key.

Spark's stream-stream join costs several state store reads and writes per row. To reduce that, each
micro-batch is packed into one array per hash bucket of the join key. The arrays are kept in state
and joined on bucket, then unpacked and joined on the exact key. Each pair of arrays in a bucket is
joined once, so each pair of rows is too. The trade-off is that every new array is compared with
all of the other stream's arrays in its bucket.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cohortline.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

# State is keyed by bucket, so changing this count invalidates existing checkpoints.
_BUCKETS = 2**18

# Number of bucket groups per micro-batch. Each group is packed by one UDF call.
_PACKING_GROUPS = 2**10


def join_streams(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Inner join two streams with flat schemas that share no column except the join key."""
    right_fields = [field for field in right.schema if field.name != join_key]
    schema = StructType([*left.schema, *right_fields]).toNullable()
    columns = schema.names

    def unpack_and_join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left_rows = _unpack_rows(batch["left"])
            right_rows = _unpack_rows(batch["right"])
            joined = left_rows.join(
                right_rows, ["_pair", join_key], join_type="inner", use_threads=False
            )
            yield from joined.select(columns).to_batches()

    pairs = _packed(left, join_key, "left").join(
        _packed(right, join_key, "right"), "_bucket"
    )
    return pairs.mapInArrow(unpack_and_join, schema)


def _packed(stream: DataFrame, join_key: str, array_column: str) -> DataFrame:
    """Pack each micro-batch into one row per non-empty bucket, holding its rows as an array."""

    def pack_rows(table: pa.Table) -> pa.Table:
        table = table.sort_by("_bucket")
        bucket_ids, starts = np.unique(table["_bucket"].to_numpy(), return_index=True)
        offsets = pa.array(np.append(starts, len(table)), pa.int32())
        structs = (
            table.drop_columns(["_bucket", "_group"]).to_struct_array().combine_chunks()
        )
        return pa.table(
            {
                "_bucket": bucket_ids,
                array_column: pa.ListArray.from_arrays(offsets, structs),
            }
        )

    bucket_id = F.pmod(F.xxhash64(join_key), F.lit(_BUCKETS))
    bucketed = stream.filter(F.isnotnull(join_key)).withColumns(
        {"_bucket": bucket_id, "_group": bucket_id % _PACKING_GROUPS}
    )
    schema = (
        StructType().add("_bucket", "long").add(array_column, ArrayType(stream.schema))
    )
    return bucketed.groupBy("_group").applyInArrow(pack_rows, schema)


def _unpack_rows(packed_rows: pa.ListArray) -> pa.Table:
    table = pa.Table.from_struct_array(packed_rows.flatten())
    return table.append_column("_pair", packed_rows.value_parent_indices())
