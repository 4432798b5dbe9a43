"""Shard records using fixed virtual slots and a versioned slot-to-shard map.

A record's key always hashes to the same slot. A small stored table maps slots to shards so that
shards are nearly equal in bytes. When the data or the number of shards changes, a new version
moves just enough slots to rebalance, and all other records keep their shard.

Records are processed with built-in functions only. Rebalancing uses one aggregate per slot.
"""

import heapq
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmill.functions.columns import typed_literal
from feedmill.llm.frames import temp_column_name
from feedmill.operators.keyed import literal_df
from feedmill.session import configure
from feedmill.sources.stored import StoredTable

SLOT_MAP_SCHEMA = "version int, n_shards int, virtual_slot int, shard int, bytes long"
# The map is serialized with every task, so the number of slots is capped.
MAX_SLOTS = 1 << 20


def record_size(text: str = "text") -> Column:
    """Return the size of a text in UTF-8 bytes (0 for null), plus one byte for the record separator."""
    return F.zeroifnull(F.octet_length(text)).cast("long") + 1


class SlotMap:
    """A versioned slot-to-shard map stored at ``path``. Concurrent writers are not supported.

    Rows with the same ``key`` share a slot but get distinct positions. Rows with a null key are
    hashed by their ``text``. A null or empty text has size 1. Records are never split, so shard sizes
    can differ by as much as their largest slot. An empty table gives an even distribution of slots.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        n_slots: int = 8192,
        key: str = "doc_id",
        text: str = "text",
    ) -> None:
        if not 1 <= n_slots <= MAX_SLOTS:
            raise ValueError(f"a map has between 1 and {MAX_SLOTS} slots")
        self.spark = configure(spark)
        self.n_slots = n_slots
        self.key = key
        self.text = text
        self._table = StoredTable(spark, path)

    def versions(self) -> DataFrame:
        """Return all versions of the map, with schema ``SLOT_MAP_SCHEMA``."""
        return (
            self._table.read()
            if self._table.exists()
            else literal_df(self.spark, [], SLOT_MAP_SCHEMA)
        )

    def latest_version(self) -> int:
        """Return the latest version number, or 0 if there is none yet. Versions start at 1."""
        return (
            self.versions().agg(F.max("version")).first()[0]
            if self._table.exists()
            else 0
        )

    def shards(self, version: int | None = None) -> list[int]:
        """Return the shard of each slot in ``version``, which defaults to the latest."""
        version = self.latest_version() if version is None else version
        rows = (
            self.versions()
            .filter(F.col("version") == version)
            .select("virtual_slot", "shard")
            .take(MAX_SLOTS)
        )
        if len(rows) != self.n_slots:
            raise ValueError(
                f"version {version} of the map has {len(rows)} slots, not {self.n_slots}"
            )
        return [shard for _, shard in sorted(rows)]

    def rebalance(
        self, records: DataFrame, n_shards: int, tolerance: float = 0.01
    ) -> int:
        """Update the latest map to balance ``records`` across ``n_shards`` and return the resulting version.

        Slots move only if a shard was removed or deviates from the mean size by more than the fraction
        ``tolerance``. If no slot moves, no new version is written.
        """
        if not 1 <= n_shards <= self.n_slots:
            raise ValueError("there must be at least one shard, and a slot for each")
        sizes = self._per_slot(records, F.sum(record_size(self.text)))
        version = self.latest_version()
        old_shards = self.shards(version) if version else [None] * self.n_slots
        new_shards = _rebalance_slots(old_shards, sizes, n_shards, tolerance)
        if new_shards == old_shards:
            return version
        metadata = {"version": version + 1, "n_shards": n_shards}
        rows = [
            metadata
            | {"virtual_slot": slot, "shard": new_shards[slot], "bytes": sizes[slot]}
            for slot in range(self.n_slots)
        ]
        self._table.append(literal_df(self.spark, rows, SLOT_MAP_SCHEMA))
        return version + 1

    def assign(self, records: DataFrame, version: int | None = None) -> DataFrame:
        """Add each record's ``virtual_slot``, ``shard`` and ``position`` in the shard, numbered consecutively from 0.

        A shard is ordered by slot and key. Records are numbered within their slot and offset by the row
        count of the shard's preceding slots, so no task sorts a whole shard. Existing columns with these
        names are overwritten.
        """
        shards = self.shards(version)
        rows_per_shard = Counter()
        offsets = []
        for shard, count in zip(shards, self._per_slot(records, F.count("*"))):
            offsets.append(rows_per_shard[shard])
            rows_per_shard[shard] += count
        slot_col = temp_column_name()
        tiebreak_col = temp_column_name()
        with_slots = records.withColumns(
            {slot_col: self._slot(), tiebreak_col: F.xxhash64(self.text)}
        )
        index_in_slot = (
            F.row_number().over(
                Window.partitionBy(slot_col).orderBy(self.key, tiebreak_col)
            )
            - 1
        )
        assignment_cols = {
            "virtual_slot": F.col(slot_col),
            "shard": typed_literal(shards, "array<int>")[F.col(slot_col)],
            "position": typed_literal(offsets, "array<long>")[F.col(slot_col)]
            + index_in_slot,
        }
        return with_slots.withColumns(assignment_cols).drop(slot_col, tiebreak_col)

    def write(self, records: DataFrame, path: str, version: int | None = None) -> None:
        """Write the assigned records as Parquet to the new directory ``path``, partitioned by shard."""
        self.assign(records, version).write.partitionBy("shard").parquet(path)

    def _slot(self) -> Column:
        record_hash = F.when(F.isnull(self.key), F.xxhash64(self.text)).otherwise(
            F.xxhash64(self.key)
        )
        return F.pmod(record_hash, self.n_slots).cast("int")

    def _per_slot(self, records: DataFrame, agg_expr: Column) -> list[int]:
        totals = dict(
            records.groupBy(self._slot().alias(temp_column_name()))
            .agg(agg_expr)
            .collect()
        )
        return [totals.get(slot, 0) for slot in range(self.n_slots)]


def _rebalance_slots(
    shards: list[int | None], sizes: list[int], n_shards: int, tolerance: float
) -> list[int]:
    """Evict slots from shards above the mean, then assign unassigned slots, largest first, to the least loaded shard."""
    shards = [
        shard if shard is not None and shard < n_shards else None for shard in shards
    ]
    loads = [0] * n_shards
    slot_counts = Counter(shards)
    for shard, size in zip(shards, sizes):
        if shard is not None:
            loads[shard] += size
    mean_load = sum(sizes) / n_shards
    if None not in slot_counts and all(
        abs(load - mean_load) <= tolerance * mean_load for load in loads
    ):
        return shards

    largest_first = sorted(range(len(sizes)), key=lambda slot: -sizes[slot])
    for slot in largest_first:
        if (shard := shards[slot]) is not None and 0 < sizes[slot] <= loads[
            shard
        ] - mean_load:
            shards[slot] = None
            loads[shard] -= sizes[slot]
            slot_counts[shard] -= 1

    def assign_greedily(
        slots: list[int], weights: list[int], initial_loads: list[int]
    ) -> None:
        load_heap = sorted(zip(initial_loads, range(n_shards)))
        for slot in slots:
            load, shards[slot] = load_heap[0]
            slot_counts[shards[slot]] += 1
            heapq.heapreplace(load_heap, (load + weights[slot], shards[slot]))

    assign_greedily(
        [slot for slot in largest_first if shards[slot] is None and sizes[slot]],
        sizes,
        loads,
    )
    # Assign empty slots to the shards with the fewest slots, so future records are evenly distributed too.
    empty_slots = [slot for slot, shard in enumerate(shards) if shard is None]
    assign_greedily(
        empty_slots, [1] * len(sizes), [slot_counts[shard] for shard in range(n_shards)]
    )
    return shards
