"""Distributed row numbers and running totals for tables and groups too large for one task.

A window function processes each window partition in a single task. This module instead splits the
sort order into key ranges of similar size, so a large group can span several ranges. Running totals
are computed within each range and then offset by the totals of the preceding ranges.

Range boundaries are embedded in the query plan as literals. A row's range therefore depends only on
its key, and results are deterministic across task retries.
"""

import json
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate, groupby
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    ntile,
    spark_partition_id,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import StringType

from foldwise.functions.columns import evaluate_once, constant_array
from foldwise.functions.numbers import total
from foldwise.parallel import task_count

ROWS_PER_RANGE = (10_000, 4_000_000)
SAMPLED_KEYS_PER_RANGE = 200
SAMPLED_KEYS_PER_TASK = 1_000_000
# Boundaries need not be existing keys, so strings can be truncated to this length.
BOUNDARY_TEXT_CHARS = 128

_RANGE_COL = "_range"


def _sample_range_boundaries(
    keys_df: DataFrame, row_count: int, num_ranges: int
) -> list[dict]:
    """Return ascending boundaries for evenly sized ranges. They affect balance, not correctness.

    The number of sort tasks scales with the sample size, and only the boundaries are collected.
    """
    if num_ranges == 1:
        return []
    truncated_cols = {
        field.name: substring(field.name, 1, BOUNDARY_TEXT_CHARS)
        for field in keys_df.schema
        if isinstance(field.dataType, StringType)
    }
    sample_size = min(row_count, SAMPLED_KEYS_PER_RANGE * num_ranges)
    num_tasks = math.ceil(sample_size / SAMPLED_KEYS_PER_TASK)
    sampled = keys_df.sample(sample_size / row_count, seed=0).withColumns(
        truncated_cols
    )
    partitioned = sampled.select(struct("*").alias("key")).repartitionByRange(
        num_tasks, "key"
    )
    tile = ntile(math.ceil(num_ranges / num_tasks)).over(
        Window.partitionBy("task").orderBy("key")
    )
    tiled = partitioned.withColumn("task", spark_partition_id()).withColumn(
        "tile", tile
    )
    min_keys = (
        tiled.groupBy("task", "tile").agg(F.min("key").alias("key")).orderBy("key")
    )
    distinct_keys = dict.fromkeys(
        key for (key,) in min_keys.select(to_json("key")).collect()
    )
    return [*map(json.loads, distinct_keys)][1:]


class KeyRanges:
    """Splits the ``row_count`` rows of ``keys_df`` into about ``wanted`` balanced key ranges."""

    def __init__(self, keys_df: DataFrame, row_count: int, wanted: int):
        self._key = keys_df.schema
        self.cuts = _sample_range_boundaries(keys_df, row_count, wanted)
        self.count = len(self.cuts) + 1

    def keep_small_groups_whole(self) -> bool:
        """For each group containing exactly one boundary, move it to the start of the group.

        Groups are defined by the first key column. This can double the size of a range.
        Returns whether any group is large enough to still span multiple ranges.
        """
        group_col = self._key.names[0]
        bounds_per_group = Counter(bound.get(group_col) for bound in self.cuts)
        self.cuts = [
            (
                bound
                if bounds_per_group[bound.get(group_col)] > 1
                else {group_col: bound.get(group_col)}
            )
            for bound in self.cuts
        ]
        return len(bounds_per_group) < len(self.cuts)

    def assign(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the range index as ``name``: the number of boundaries at or below each row's key.

        Uses a binary search with one projection per bit, each holding only the boundaries it tests.
        """
        high_bits = col(name)
        rows = rows.withColumn(name, lit(0))
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = constant_array(
                self.cuts[2**bit - 1 :: 2 ** (bit + 1)], self._key
            )
            in_upper_half = struct(*self._key.names) >= get(midpoints, high_bits)
            rows = rows.withColumn(
                name, 2 * high_bits + when(in_upper_half, 1).otherwise(0)
            )
        return rows.withColumn(name, evaluate_once(high_bits))


class GlobalOrder:
    """A total ordering of ``rows`` by ``group_by``, then ``order_by``, ascending with nulls first.

    Together, these columns must uniquely identify a row. They are scanned three times before the
    single shuffle of full rows, so materialize expensive inputs first. Results are sorted both
    within and across partitions.
    """

    def __init__(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        group_by: Sequence[str] = (),
        row_count: int | None = None,
    ):
        keys_df = rows.select(*group_by, *order_by)
        self.row_count = keys_df.count() if row_count is None else row_count
        self._order_by = order_by
        self._group_by = group_by
        num_tasks = task_count(rows.sparkSession, self.row_count, ROWS_PER_RANGE)
        ranges = KeyRanges(keys_df, self.row_count, num_tasks)
        self._cuts = ranges.cuts
        self._rows = ranges.assign(rows, _RANGE_COL)

    def running_totals(self, **values: Column) -> DataFrame:
        """Add one column per keyword with the inclusive running sum of its integers per group."""
        offsets = {
            name: self._carry(subtotals)
            for name, subtotals in self._closing_totals(values).items()
        }
        partitioned = self._rows.repartitionById(len(self._cuts) + 1, _RANGE_COL)
        return self._accumulate(partitioned, values, offsets)

    def numbered(self, name: str, first: int = 1) -> DataFrame:
        """Add consecutive row numbers starting at ``first`` in each group."""
        return self.running_totals(**{name: lit(1)}).withColumn(
            name, col(name) + (first - 1)
        )

    def at_positions(
        self, name: str, intervals: Sequence[tuple[int, int]]
    ) -> DataFrame:
        """Add 1-based row numbers and keep the rows within any of the inclusive ``intervals``.

        Only ranges that overlap an interval are shuffled.
        """
        if self._group_by:
            raise ValueError("positions are defined for an order without groups")
        ones = {name: lit(1)}
        offsets = self._carry(self._closing_totals(ones)[name])
        overlapping_ranges = [
            index
            for index, (offset, end) in enumerate(
                zip(offsets, [*offsets[1:], self.row_count])
            )
            if any(first <= end and last > offset for first, last in intervals)
        ]
        pruned = self._rows.filter(col(_RANGE_COL).isin(overlapping_ranges))
        in_interval = reduce(
            or_, (col(name).between(*interval) for interval in intervals), lit(False)
        )
        return self._accumulate(pruned, ones, {name: offsets}).filter(in_interval)

    def _in_group_of_cut(self, bound_index: Column) -> Column:
        if not self._group_by:
            return bound_index.between(0, len(self._cuts) - 1)
        schema = self._rows.select(*self._group_by).schema
        # Struct comparison is null-safe.
        return struct(*schema.names) == get(
            constant_array(self._cuts, schema), bound_index
        )

    def _closing_totals(self, values: Mapping[str, Column]) -> dict[str, list[int]]:
        """For each boundary, sum each value over the boundary's group in the range ending there."""
        totals = {name: [0] * len(self._cuts) for name in values}
        if self._cuts:
            boundary_groups = self._rows.filter(self._in_group_of_cut(col(_RANGE_COL)))
            sums = [total(value).alias(name) for name, value in values.items()]
            for row in boundary_groups.groupBy(_RANGE_COL).agg(*sums).collect():
                for name in values:
                    totals[name][row[_RANGE_COL]] = row[name]
        return totals

    def _carry(self, subtotals: Sequence[int]) -> list[int]:
        """Return each range's offset: the total of its first group over all preceding ranges."""
        offsets = [0]
        pairs = zip(self._cuts, subtotals)
        for _, group in groupby(
            pairs, lambda pair: [pair[0].get(name) for name in self._group_by]
        ):
            offsets.extend(accumulate(subtotal for _, subtotal in group))
        return offsets

    def _accumulate(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        offsets: Mapping[str, list[int]],
    ) -> DataFrame:
        window = (
            Window.partitionBy(_RANGE_COL, *self._group_by)
            .orderBy(*self._order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        continues_group = self._in_group_of_cut(col(_RANGE_COL) - 1)

        def get_offset(name: str) -> Column:
            offset = get(constant_array(offsets[name], "BIGINT"), _RANGE_COL)
            return when(continues_group, offset).otherwise(0)

        sums = {
            name: F.sum(value).over(window) + get_offset(name)
            for name, value in values.items()
        }
        return df.withColumns(sums).drop(_RANGE_COL)
