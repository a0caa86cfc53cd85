"""Upserts on plain Parquet. Each write creates a new directory, so old versions stay readable."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, shiftrightunsigned, xxhash64

from reelmart.operators.ranking import keep_best
from reelmart.operators.sieve import build_bloom_filter, split_by_bloom_filter
from reelmart.sources.filesystem import glob_paths, get_size_bytes
from reelmart.sources.sizes import fits_broadcast
from reelmart.sources.warehouse import SUCCESS_MARKER, Warehouse

# Directory kinds: one upsert's rows, a full snapshot, and all upserts since the last snapshot.
CHANGES = "changes"
FULL = "full"
MERGED = "merged"
VERSION, BUCKET = "_version", "_bucket"
BUCKET_BITS = 30
# Above this many buckets a lookup reads most pages anyway, so a Bloom filter is used instead.
MAX_FILTER_BUCKETS = 2000
# Compact into a new snapshot once the change sets reach this fraction of the snapshot's size.
COMPACTION_THRESHOLD = 0.25

VersionDir = tuple[int, str]


class VersionedTable:
    """A keyed, single-writer table stored as a full snapshot followed by change sets.

    An upsert writes only the changed rows. Rows are sorted by key hash, so lookups can skip data
    using Parquet statistics. Both therefore scale with the size of the change, not of the table.
    After `max_change_sets` upserts, the change sets are merged or, if they have grown large,
    compacted into a new snapshot.

    A directory is committed only once Spark writes its success marker, so partial writes have no
    effect. Superseded directories are left to the storage retention policy, as readers may still
    be using them.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        max_change_sets: int = 24,
    ):
        self._spark = warehouse.spark
        self._parts = warehouse.within(name)
        self._keys = list(keys)
        self._max_change_sets = max_change_sets
        self._columns: str | None = None

    def latest_version(self) -> int | None:
        """Return the latest committed version (0-based), or None if there is none."""
        return max((version for version, _ in self._live_folders()), default=None)

    def replace(self, df: DataFrame, version: int | None = None) -> int:
        """Overwrite the table with `df` (one row per key) and return the new version."""
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        self._columns = self._write(df, version, FULL).schema.toNullable().toDDL()
        return version

    def upsert(self, df: DataFrame) -> int:
        """Upsert `df` (one row per key) into the table and return the new version."""
        live_dirs = self._live_folders()
        if not live_dirs:
            return self.replace(df)
        version = live_dirs[-1][0] + 1
        self._write(df, version, CHANGES)
        if len(live_dirs) >= self._max_change_sets:
            change_dirs = [*live_dirs[1:], (version, CHANGES)]
            if sum(map(self._bytes, change_dirs)) >= COMPACTION_THRESHOLD * self._bytes(
                live_dirs[0]
            ):
                self.replace(self.read(), version)
            else:
                self._write(self._latest(self._scan(change_dirs)), version, MERGED)
        return version

    def read(
        self, version: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of the given version, or the latest version by default.

        If `only` is given, return just the rows matching its keys. It is evaluated more than once.
        """
        live_dirs = self._live_folders(version)
        if not live_dirs:
            raise FileNotFoundError(f"No table is stored at {self._parts.root}")
        bucket_filter = None if only is None else self._in_buckets_of(only)

        def scan_matching_rows(version_dirs: Sequence[VersionDir]) -> DataFrame:
            df = self._scan(version_dirs)
            if only is None:
                return df
            if bucket_filter == "true" and not fits_broadcast(only):
                bloom_filter = build_bloom_filter(only, xxhash64(self._bucket()))
                df = split_by_bloom_filter(df, xxhash64(BUCKET), bloom_filter)[0]
            return (
                df.filter(bucket_filter)
                .join(only, self._keys, "left_semi")
                .select(*df.columns)
            )

        df = scan_matching_rows(live_dirs[:1])
        if len(live_dirs) > 1:
            changes = scan_matching_rows(live_dirs[1:])
            unchanged = df.join(changes.select(*self._keys), self._keys, "left_anti")
            df = (self._latest(changes) if len(live_dirs) > 2 else changes).unionByName(
                unchanged
            )
        return df.drop(VERSION, BUCKET)

    def changes(self, version: int) -> DataFrame:
        """Return the rows upserted in the given version."""
        return self._scan([(version, CHANGES)]).drop(VERSION, BUCKET)

    def _latest(self, changes: DataFrame) -> DataFrame:
        return keep_best(changes, self._keys, [desc(VERSION)])

    def _bucket(self) -> Column:
        # Cast to string so a key has the same hash regardless of its integer type.
        key_hash = xxhash64(*(col(key).cast("string") for key in self._keys))
        return shiftrightunsigned(key_hash, 64 - BUCKET_BITS).cast("int")

    def _in_buckets_of(self, keys: DataFrame) -> str:
        buckets = keys.select(self._bucket()).distinct().take(MAX_FILTER_BUCKETS + 1)
        if len(buckets) > MAX_FILTER_BUCKETS:
            return "true"
        return (
            f"{BUCKET} IN ({', '.join(str(row[0]) for row in buckets)})"
            if buckets
            else "false"
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> DataFrame:
        with_metadata = df.withColumns(
            {VERSION: lit(version).cast("bigint"), BUCKET: self._bucket()}
        )
        partitioned = (
            with_metadata
            if kind == CHANGES
            else with_metadata.repartitionByRange(BUCKET)
        )
        # This can only overwrite partial output from a failed write of the same version.
        return self._parts.write_folder(
            _format_dir_name(version, kind), partitioned.sortWithinPartitions(BUCKET)
        )

    def _scan(self, version_dirs: Sequence[VersionDir]) -> DataFrame:
        paths = [
            self._parts.path(_format_dir_name(*version_dir))
            for version_dir in version_dirs
        ]
        if self._columns is None:
            snapshot = self._parts.read_folder(
                _format_dir_name(*self._live_folders()[0])
            )
            self._columns = snapshot.schema.toDDL()
        return self._spark.read.schema(self._columns).parquet(*paths)

    def _bytes(self, version_dir: VersionDir) -> int:
        return get_size_bytes(
            self._spark, self._parts.path(_format_dir_name(*version_dir))
        )

    def _live_folders(self, max_version: int | None = None) -> list[VersionDir]:
        """Return the latest full snapshot, followed by the change sets written after it."""
        live_dirs: list[VersionDir] = []
        pattern = f"*-{{{CHANGES},{FULL},{MERGED}}}/{SUCCESS_MARKER}"
        for marker_path in glob_paths(self._spark, self._parts.root, pattern):
            version, kind = marker_path.split("/")[-2].split("-")
            if max_version is None or int(version) <= max_version:
                retained_dirs = {FULL: [], MERGED: live_dirs[:1], CHANGES: live_dirs}[
                    kind
                ]
                live_dirs = [*retained_dirs, (int(version), kind)]
        return live_dirs


def _format_dir_name(version: int, kind: str) -> str:
    """Format a name that sorts by version, with a change set before the directory compacting it."""
    return f"{version:012d}-{kind}"
