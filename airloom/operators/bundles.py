"""Pack consecutive rows with equal keys into a single row (a bundle) for joins and shuffles.

The key columns, and any columns added by a join, are then shuffled only once per bundle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline
from pyspark.sql.types import ArrayType, StructField, StructType

# Longer runs are split into several bundles, so that bundle count roughly tracks workload.
BUNDLE_ROWS = 64

_ARRAY_COLUMN_PREFIX = "_each_"


def bundle(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first row of each run of equal keys, with arrays of the run's non-key columns.

    Does not sort or shuffle. Any row order works, but sorted input produces the fewest bundles.
    """
    column_types = {field.name: field.dataType for field in df.schema}
    value_columns = [name for name in column_types if name not in keys]
    column_types |= {
        _ARRAY_COLUMN_PREFIX + name: ArrayType(column_types[name])
        for name in value_columns
    }

    def bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            key_codes = [
                batch[key].dictionary_encode("encode").indices.to_numpy()
                for key in keys
            ]
            is_run_start = np.diff(key_codes, prepend=-1).any(axis=0)
            row_indices = np.arange(len(batch))
            indices_in_run = row_indices - np.maximum.accumulate(
                row_indices * is_run_start
            )
            starts = np.flatnonzero(indices_in_run % BUNDLE_ROWS == 0)
            offsets = pa.array(np.append(starts, len(batch)), pa.int32())
            arrays = (
                pa.ListArray.from_arrays(offsets, batch[name]) for name in value_columns
            )
            yield pa.record_batch(
                [*batch.take(starts).columns, *arrays], names=list(column_types)
            )

    return df.mapInArrow(
        bundle_batches,
        StructType([StructField(*field) for field in column_types.items()]),
    )


def unbundle(bundles: DataFrame) -> DataFrame:
    """Explode bundles back into rows, keeping any columns added after bundling."""
    array_columns = {
        name.removeprefix(_ARRAY_COLUMN_PREFIX): name
        for name in bundles.columns
        if name.startswith(_ARRAY_COLUMN_PREFIX)
    }
    zipped_rows = arrays_zip(
        *(col(array).alias(name) for name, array in array_columns.items())
    )
    columns = bundles.drop(*array_columns.values()).columns
    shared_columns = (name for name in columns if name not in array_columns)
    return bundles.select(*shared_columns, inline(zipped_rows)).select(*columns)
