"""Look up a batch's keys in a large Parquet history without a full scan.

Files are sorted by an integer key and written in small row groups, each with a Bloom filter on that
key. A batch's keys are summarized as a predicate of bounded size, which Spark pushes down to the
scan. Ranges are checked against row group and page statistics, and individual keys against the
Bloom filters. The predicate never excludes a key of the batch; a join then removes false positives.
"""

from collections.abc import Sequence
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, shiftright

from railtally.sources.partitions import estimate_size_bytes

MIN_BYTES_SETTING = "spark.railtally.lookup.minBytes"
_DEFAULT_MIN_BYTES = 1 << 24

ROW_GROUP_ROWS = 1 << 17
_PAGE_ROWS = 1 << 12

# Maximum number of individual keys and of ranges in a KeyRanges.
_MOST_KEYS, _MOST_RANGES = 4096, 32
_MIN_RANGE_LENGTH = 64
# Keys are bucketed by progressively larger right shifts. A shift of 52 leaves at most 4096 buckets.
_BUCKET_SHIFT_BITS = (0, 8, 12, 16, 24, 36, 52)

Range = tuple[int, int]


def write_for_lookup(
    rows: DataFrame, path: str, key: str, folders: Sequence[str] = ()
) -> None:
    """Write Parquet optimized for lookups by ``key``, partitioned by the columns in ``folders``."""
    options = {
        "parquet.block.row.count.limit": ROW_GROUP_ROWS,
        "parquet.page.row.count.limit": _PAGE_ROWS,
        # Each row group is probed for thousands of keys, so false positives must be very rare.
        f"parquet.bloom.filter.enabled#{key}": True,
        f"parquet.bloom.filter.fpp#{key}": 1e-5,
        "parquet.bloom.filter.max.bytes": 4 * ROW_GROUP_ROWS,
        # Adaptive sizing keeps the Bloom filter small for small batches.
        "parquet.bloom.filter.adaptive.enabled": True,
        f"parquet.bloom.filter.candidates.number#{key}": 8,
    }
    sorted_df = rows.sortWithinPartitions(*folders, key)
    sorted_df.write.options(**options).parquet(path, partitionBy=list(folders) or None)


class KeyRanges(NamedTuple):
    """A set of ``key`` values: ``singles``, disjoint inclusive ``ranges`` and a ``null`` flag."""

    key: str
    singles: list[int]
    ranges: list[Range]
    null: bool

    def condition(self) -> Column:
        """Return a predicate matching rows whose key is in this set."""
        return (
            self._in_ranges() | self._among_singles()
            if self.singles
            else self._in_ranges()
        )

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in this set.

        Parquet ignores Bloom filters for an IN list ORed with a range, so each gets its own scan.
        """
        if not self.singles or not (self.ranges or self.null):
            return df.where(self.condition())
        return df.where(self._in_ranges()).union(df.where(self._among_singles()))

    def _in_ranges(self) -> Column:
        return _build_range_predicate(self.key, self.ranges) | (
            isnull(self.key) & self.null
        )

    def _among_singles(self) -> Column:
        # Statistics use only an IN list's min and max, so add ranges that exclude its widest gaps.
        bounding_ranges = _merge_ranges(
            [(value, value) for value in self.singles], _MOST_RANGES
        )
        in_list = ", ".join(f"{value}L" for value in self.singles)
        return expr(f"`{self.key}` IN ({in_list})") & _build_range_predicate(
            self.key, bounding_ranges
        )


def covering(rows: DataFrame, key: str, most_singles: int = _MOST_KEYS) -> KeyRanges:
    """Eagerly compute a :class:`KeyRanges` that contains every value of ``key`` in ``rows``.

    The result is exact for a few thousand keys, and for long runs of new keys mixed with sparse
    old ones. Beyond that it also includes the narrowest gaps.
    """
    buckets, singles, ranges = _collect_key_buckets(rows, key), [], []
    runs = _merge_ranges(
        sorted(
            key_range for bucket in buckets for key_range in _bucket_to_ranges(*bucket)
        )
    )
    for first, last in sorted(runs, key=lambda run: run[1] - run[0]):
        if (
            last - first < _MIN_RANGE_LENGTH
            and len(singles) + last - first < most_singles
        ):
            singles += range(first, last + 1)
        else:
            ranges.append((first, last))
    ranges = _merge_ranges(sorted(ranges), _MOST_RANGES)
    outside_ranges = (
        value
        for value in singles
        if not any(first <= value <= last for first, last in ranges)
    )
    return KeyRanges(
        key,
        sorted(outside_ranges),
        ranges,
        any(min_key is None for min_key, *_ in buckets),
    )


class BatchKeyFilter:
    """Pre-filters tables by a batch's keys before they are joined to the batch."""

    def __init__(self, rows: DataFrame, key: str):
        self._cover = cache(partial(covering, rows, key))

    def narrow(self, df: DataFrame) -> DataFrame:
        """Return a superset of the matching rows. Small tables are cheaper to read unfiltered."""
        min_bytes = (
            df.sparkSession.conf.get(MIN_BYTES_SETTING, None) or _DEFAULT_MIN_BYTES
        )
        return (
            self._cover().pick(df) if estimate_size_bytes(df) >= int(min_bytes) else df
        )


def _collect_key_buckets(rows: DataFrame, key: str) -> list[tuple]:
    """Collect the min key, max key and row count for each of at most a few thousand buckets."""
    for bits in _BUCKET_SHIFT_BITS:
        grouped = rows.groupBy(shiftright(col(key).cast("long"), bits))
        buckets = grouped.agg(F.min(key), F.max(key), count("*")).take(_MOST_KEYS + 2)
        if len(buckets) <= _MOST_KEYS + 1:
            break
    return [bucket[1:] for bucket in buckets]


def _bucket_to_ranges(
    min_key: int | None, max_key: int | None, rows: int
) -> set[Range]:
    if min_key is None:
        return set()
    return (
        {(min_key, max_key)} if rows > 2 else {(min_key, min_key), (max_key, max_key)}
    )


def _merge_ranges(ranges: list[Range], max_ranges: int | None = None) -> list[Range]:
    """Merge contiguous sorted ranges, then close the narrowest gaps to fit ``max_ranges``."""
    gaps = {
        index: ranges[index][0] - ranges[index - 1][1] - 1
        for index in range(1, len(ranges))
    }
    widest_gaps = sorted(filter(gaps.get, gaps), key=gaps.get, reverse=True)
    splits = [0, *sorted(widest_gaps[: max_ranges and max_ranges - 1]), len(ranges)]
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in zip(splits, splits[1:])
        if end
    ]


def _build_range_predicate(key: str, ranges: list[Range]) -> Column:
    predicates = [
        f"`{key}` >= {first}L AND `{key}` <= {last}L" for first, last in ranges
    ]
    return expr(" OR ".join(predicates) or "false")
