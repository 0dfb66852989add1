"""Merge-on-read upserts and deletes whose cost scales with the change size, not the table size.

Late events affect every week of the log, so overwriting the affected partitions would rewrite
nearly the whole table for each batch. Changes are instead appended to a separate change table and
merged with the base (settled) rows on read. The two are compacted once the superseded rows exceed
half the number of inserted rows, so an insert-only table is never compacted.

Both tables are bucketed by a hash of the lookup columns, so a lookup shuffles only the requested
keys and scans the stored rows once.
"""

from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from fetchlens.sources.buckets import read_bucketed, write_bucketed
from fetchlens.sources.schemas import LONG, build_schema
from fetchlens.sources.store import Store, Table

FOLD_AT_SHARE = 0.5
# Each group is salted across up to this many buckets to limit skew. Must be a power of two.
GROUP_SPREAD = 64
_HASH_COLUMN = "lookup_hash"


def _select_change_side(
    changes: DataFrame, side: str, key: tuple[str, ...], *extra_columns: str
) -> DataFrame:
    return changes.filter(col(side).isNotNull()).select(
        *key, f"{side}.*", *extra_columns
    )


class ChangeSet(NamedTuple):
    """The changes made by an update: the before (``old``) and after (``new``) struct for each key."""

    pairs: DataFrame
    key: tuple[str, ...]

    @property
    def outgoing(self) -> DataFrame:
        return _select_change_side(self.pairs, "old", self.key)

    @property
    def incoming(self) -> DataFrame:
        return _select_change_side(self.pairs, "new", self.key)

    def both(self, *value_columns: str) -> DataFrame:
        """Select the given columns of the old and new rows in one pass, labeled with their ``side``."""

        def build_side_struct(side: str) -> Column:
            fields = (f"{side}.{name}" for name in value_columns)
            return struct(when(col(side).isNotNull(), side).alias("side"), *fields)

        return self.pairs.select(
            inline(array(build_side_struct("old"), build_side_struct("new")))
        ).dropna(subset="side")


class PartialSnapshot(NamedTuple):
    """A copy of a subset of base rows, valid until compaction replaces its ``source`` directories."""

    source: list[str]
    rows: DataFrame


class KeyedTable:
    """A stored table with one row per key, using null-safe key comparison.

    Rows are looked up by ``key``, or by ``group`` (a subset of the key columns) if given.
    """

    def __init__(
        self,
        name: str,
        schema: StructType,
        key: tuple[str, ...],
        group: tuple[str, ...] = (),
    ):
        self.key = key
        self._lookup, self._spread = (group, GROUP_SPREAD) if group else (key, 1)
        key_schema = build_schema(
            StructType([schema[column] for column in key]), **{_HASH_COLUMN: LONG}
        )
        value_schema = StructType([field for field in schema if field.name not in key])
        change_schema = build_schema(
            key_schema, old=value_schema, new=value_schema, update_no=LONG
        )
        self.values = value_schema.names
        self._settled = Table(
            name, build_schema(key_schema, value_schema), bucket_column=_HASH_COLUMN
        )
        self._changes = Table(
            f"{name}_changes", change_schema, bucket_column=_HASH_COLUMN
        )
        self._counts = f"{name}_row_counts"

    def exists(self, store: Store) -> bool:
        return store.has(self._settled)

    def read(
        self, store: Store, among: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return all current rows, or only those matching ``among``, including any hash collisions.

        ``where`` is an extra join condition that compares the key with other columns of ``among``.
        """
        base_df, changes = self._look_up(store, store.read(self._settled), among, where)
        if not store.folders(self._changes):
            return base_df.drop(_HASH_COLUMN, "update_no")
        return self._still_current(
            store, base_df.unionByName(self._later(changes)), changes
        )

    def versions(
        self,
        store: Store,
        among: DataFrame | None = None,
        snapshot: PartialSnapshot | None = None,
    ) -> DataFrame:
        """Return the rows of :meth:`read` plus any superseded versions still stored, in one pass.

        With a ``snapshot``, only the rows it was created for are guaranteed to be found.
        """
        use_snapshot = snapshot is not None and snapshot.source == store.folders(
            self._settled
        )
        base_df = snapshot.rows if use_snapshot else store.read(self._settled)
        base_df, changes = self._look_up(store, base_df, among)
        return base_df.unionByName(self._later(changes)).drop(_HASH_COLUMN, "update_no")

    def excerpt(self, store: Store, among: DataFrame, path: str) -> PartialSnapshot:
        """Snapshot the base rows matching ``among`` to a new directory, for repeated lookups."""
        matched_df, _ = self._look_up(store, store.read(self._settled), among)
        write_bucketed(
            matched_df.drop("update_no"), path, _HASH_COLUMN, store.buckets()
        )
        rows = read_bucketed(
            store.spark, [path], self._settled.schema, _HASH_COLUMN, store.buckets()
        )
        return PartialSnapshot(store.folders(self._settled), rows)

    def since_settled(self, store: Store) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the current base rows, the superseded base rows, and the current changed rows."""
        base_df, changes = self._look_up(store, store.read(self._settled))
        first_changes = changes.groupBy(*self.key).agg(
            min_by("old", "update_no").alias("old")
        )
        return (
            self._still_current(store, base_df, changes),
            _select_change_side(first_changes, "old", self.key),
            self._still_current(store, self._later(changes), changes),
        )

    def replace(self, store: Store, rows: DataFrame) -> None:
        store.replace(self._settled, rows.withColumn(_HASH_COLUMN, self._hash(store)))
        store.clear(self._changes)
        store.notes.pop(self._counts, None)

    def update(self, store: Store, changes: DataFrame) -> ChangeSet:
        """Apply one change per key, where the ``old`` struct is the current row and ``new`` replaces it.

        A null ``old`` is an insert, and a null ``new`` is a delete.
        """
        update_no = store.notes.get(self._changes.name, 0) + 1
        side_structs = {
            side: when(
                col(side).isNotNull(),
                struct(*(f"{side}.{name}" for name in self.values)),
            )
            for side in ("old", "new")
        }
        versioned_changes = changes.withColumns(
            {**side_structs, "update_no": lit(update_no).cast("long")}
        )
        appended_changes = store.append(
            self._changes, versioned_changes.withColumn(_HASH_COLUMN, self._hash(store))
        )
        store.notes[self._changes.name] = update_no
        if self._is_worth_folding(store, appended_changes):
            self.replace(store, self.read(store))
        return ChangeSet(appended_changes, self.key)

    def _is_worth_folding(self, store: Store, appended_changes: DataFrame) -> bool:
        """Check whether compaction is due. Counts are saved with the commit to avoid recounting rows.

        Base rows are counted only when the change counts alone are inconclusive.
        """
        counts = store.notes[self._counts] = Counter(store.notes.get(self._counts))
        uncounted_changes = appended_changes if counts else store.read(self._changes)
        superseded_count, change_count = uncounted_changes.agg(
            count("old"), count("*")
        ).first()
        counts.update(
            displaced=superseded_count, inserted=change_count - superseded_count
        )
        excess = counts["displaced"] - FOLD_AT_SHARE * counts["inserted"]
        if excess > 0 and "settled" not in counts:
            counts["settled"] = store.read(self._settled).count()
        return excess > FOLD_AT_SHARE * counts["settled"]

    def _look_up(
        self,
        store: Store,
        base_df: DataFrame,
        among: DataFrame | None = None,
        where: Column | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the base rows (with ``update_no`` 0) and the changes that match a lookup."""
        changes = store.read(self._changes)
        if among is not None:
            lookup_hashes = self._sought(store, among).hint("shuffle_hash")
            join_condition = [
                col(_HASH_COLUMN) == col("_sought"),
                *([] if where is None else [where]),
            ]
            base_df, changes = (
                df.join(lookup_hashes, join_condition, "left_semi")
                for df in (base_df, changes)
            )
        return base_df.withColumn("update_no", lit(0).cast("long")), changes

    def _later(self, changes: DataFrame) -> DataFrame:
        return _select_change_side(changes, "new", self.key, _HASH_COLUMN, "update_no")

    def _still_current(
        self, store: Store, versions: DataFrame, changes: DataFrame
    ) -> DataFrame:
        key = struct(*self.key)
        # Comparing a single struct lets base and changed rows share one scan of the superseding changes.
        version = struct(key.alias("key"), "update_no")
        superseding_changes = changes.filter(col("old").isNotNull()).select(
            self._hash(store).alias("_hash"), version.alias("_next")
        )
        is_superseded = [
            col(_HASH_COLUMN) == col("_hash"),
            # An equality condition on the keys would make Spark ignore the bucketing and shuffle by key.
            key >= col("_next.key"),
            version < col("_next"),
        ]
        current_df = versions.join(
            superseding_changes.hint("shuffle_hash"), is_superseded, "left_anti"
        )
        return current_df.drop(_HASH_COLUMN, "update_no")

    def _salts(self, store: Store) -> int:
        return min(self._spread, store.buckets())

    def _unsalted_hash(self) -> Column:
        """Hash the lookup columns, reserving the low bits for the salt so groups share all hashes or none."""
        return xxhash64(*self._lookup, lit(0).cast("long")).bitwiseOR(self._spread - 1)

    def _hash(self, store: Store) -> Column:
        salt = pmod(xxhash64(*self.key), lit(self._salts(store)))
        return self._unsalted_hash().bitwiseXOR(salt)

    def _sought(self, store: Store, among: DataFrame) -> DataFrame:
        return (
            among.withColumn("_sought", self._unsalted_hash())
            .drop(*self._lookup)
            .distinct()
            .withColumn("_salt", explode(sequence(lit(0), lit(self._salts(store) - 1))))
            .withColumn("_sought", col("_sought").bitwiseXOR(col("_salt")))
        )
