"""Apply an Arrow kernel to a single DataFrame column."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from foldwise.functions.columns import quoted
from foldwise.llm.kernels.batches import Kernel, apply_in_slices


def map_column(
    df: DataFrame, values: Column, kernel: Kernel, output_ddl: str, keep: Sequence[str]
) -> DataFrame:
    """Apply ``kernel`` to ``values`` and return the ``keep`` columns plus those in ``output_ddl``.

    An output column replaces a ``keep`` column of the same name. No other columns leave the JVM.
    """
    output_schema = StructType.fromDDL(output_ddl)
    keep_cols = [name for name in keep if name.lower() not in output_schema.names]
    # Spark cannot pass columns with dots in their names to Python, so rename them by position.
    input_df = df.select(*map(quoted, keep_cols), values).toDF(
        *map(str, range(len(keep_cols) + 1))
    )
    schema = StructType([*input_df.schema.fields[:-1], *output_schema.fields])
    result_df = input_df.mapInArrow(
        partial(apply_in_slices, kernel, schema.names), schema
    )
    return result_df.toDF(*keep_cols, *output_schema.names)
