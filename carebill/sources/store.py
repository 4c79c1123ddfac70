"""A versioned store of Parquet datasets with atomic multi-dataset commits.

Data is only ever written to new folders. A small versioned manifest lists the folders that make up
each dataset, and a job commits by writing the next manifest. Until then readers see the previous
version, so a job that fails part-way has no visible effect and can safely be retried::

    <root>/_versions/0000000007.json
    <root>/<dataset>/<unique name>/part-*.parquet

An insert appends a folder. Updates and deletes are copy-on-write: the affected ranges of the key
(the dataset's first column) are rewritten to a new folder and filtered out of older folders on
read. The store doesn't track individual files, so a folder may contain any number of them, in any
layout that Spark can read.

Nothing in a store is overwritten or deleted. Writes from the jobs and streams of one application
are serialized by a lock. Only one application should write at a time: on a version conflict, the
commit fails with ``ConcurrentWriteError`` and publishes nothing.
"""

from __future__ import annotations

import json
import logging
import operator
import threading
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carebill.filesystem import HadoopPath
from carebill.operators.joins import union_all
from carebill.operators.mutations import Change
from carebill.operators.ranges import ALL_KEYS, LOWEST, KeyRanges
from carebill.runtime import map_concurrently, estimated_bytes, scratch_scope
from carebill.schema import TABLES
from carebill.sources.files import empty_dataframe, read_folders, table_path
from carebill.tables import Tables

# Writes above this size are range-partitioned by key. Smaller ones produce few files anyway.
KEY_RANGES_BYTES = 4 * 1024**3

_log = logging.getLogger(__name__)

# One lock per store, to serialize writes from this application's jobs and streams.
_writer_locks: dict[str, threading.RLock] = {}


class ConcurrentWriteError(RuntimeError):
    """Another writer committed this version first. Rerun the job against the new version."""


@dataclass(frozen=True)
class Folder:
    """A data folder whose rows are visible only if their key is in ``ranges``.

    ``trimmed`` means it also contains rows outside ``ranges``, which are filtered out on read.
    ``flat`` means it has no partition subfolders.
    """

    path: str
    ranges: KeyRanges = ALL_KEYS
    trimmed: bool = False
    flat: bool = True

    def within(self, ranges: KeyRanges) -> Folder:
        overlap = self.ranges & ranges
        return replace(
            self, ranges=overlap, trimmed=self.trimmed or overlap != self.ranges
        )


@dataclass(frozen=True)
class Dataset:
    """The schema and data folders of a table, report or outcome log.

    ``highest`` is the high-water mark of the keys written by changes.
    """

    schema: StructType
    folders: tuple[Folder, ...] = ()
    highest: int = LOWEST

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def ranges(self) -> KeyRanges:
        return reduce(
            operator.or_, (folder.ranges for folder in self.folders), KeyRanges()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows. Flat folders with the same filter share a scan; others get one each."""
        paths_by_scan = defaultdict(list)
        for folder in self.folders:
            ranges = folder.ranges if folder.trimmed else ALL_KEYS
            paths_by_scan[ranges, folder.flat or folder.path].append(folder.path)
        dfs = [
            ranges.keep(read_folders(spark, self.schema, paths), self.key)
            for (ranges, _), paths in paths_by_scan.items()
        ]
        return union_all(dfs) if dfs else empty_dataframe(spark, self.schema)

    def within(self, ranges: KeyRanges) -> Dataset:
        """Return the dataset restricted to the keys in ``ranges``."""
        restricted = (folder.within(ranges) for folder in self.folders)
        return replace(
            self, folders=tuple(folder for folder in restricted if folder.ranges)
        )

    def plus(self, *folders: Folder) -> Dataset:
        return replace(
            self, folders=self.folders + tuple(f for f in folders if f.ranges)
        )

    def written_since(self, previous: Dataset) -> Dataset:
        """Keep only the folders added since ``previous``. Their ranges cover all changed rows."""
        old_paths = {folder.path for folder in previous.folders}
        return replace(
            self, folders=tuple(f for f in self.folders if f.path not in old_paths)
        )


class Snapshot:
    """A view of a store at one version.

    Besides ``datasets``, it tracks the last id per table (``counters``), the version committed by
    each close run (``runs``), and the number of micro-batches applied to each report (``batches``).
    """

    def __init__(self, store: Store, manifest: Mapping) -> None:
        self.store = store
        self.spark = store.spark
        self.version: int = manifest.get("version", 0)
        self.counters: dict[str, int] = dict(manifest.get("counters", {}))
        self.runs: dict[str, int] = dict(manifest.get("runs", {}))
        self.batches: dict[str, int] = dict(manifest.get("batches", {}))
        self.datasets = {name: Dataset(table.schema) for name, table in TABLES.items()}
        for name, entry in manifest.get("datasets", {}).items():
            schema = StructType.fromJson(entry["schema"])
            folders = entry["folders"]
            self.datasets[name] = Dataset(
                schema, (*map(self._folder, folders),), entry["highest"]
            )

    def __contains__(self, name: str) -> bool:
        return name in self.datasets

    def has_files(self, name: str) -> bool:
        """Return whether the dataset exists and has any data folders."""
        return name in self and bool(self.datasets[name].folders)

    def read(self, name: str, ranges: KeyRanges = ALL_KEYS) -> DataFrame:
        """Read a dataset at this version, optionally restricted to the given key ranges."""
        if name not in self:
            raise KeyError(f"The store at {self.store.root} has no dataset {name!r}")
        return self.datasets[name].within(ranges).read(self.spark)

    def added_since(self, previous: Snapshot, name: str) -> DataFrame:
        """Return the rows written to a dataset since the ``previous`` snapshot."""
        dataset = self.datasets[name]
        previous_dataset = previous.datasets.get(name, Dataset(dataset.schema))
        return dataset.written_since(previous_dataset).read(self.spark)

    def tables(self) -> Tables:
        """Return the nine tables in their current state, isolated from any later writes."""
        datasets = dict(self.datasets)
        return Tables(lambda name: datasets[name].read(self.spark), self.counters)

    def manifest(self) -> dict:
        """Build the manifest. Paths inside the store are relative, so the store can be moved."""
        datasets = {
            name: {
                "schema": dataset.schema.jsonValue(),
                "folders": list(map(self._entry, dataset.folders)),
                "highest": dataset.highest,
            }
            for name, dataset in self.datasets.items()
        }
        return {
            "version": self.version,
            "counters": dict(self.counters),
            "runs": dict(self.runs),
            "batches": dict(self.batches),
            "datasets": datasets,
        }

    def _entry(self, folder: Folder) -> dict:
        path = folder.path.removeprefix(f"{self.store.root}/")
        overrides = {
            "path": path,
            "attached": path == folder.path,
            "ranges": folder.ranges.spans,
        }
        return vars(folder) | overrides

    def _folder(self, entry: Mapping) -> Folder:
        path = (
            entry["path"] if entry["attached"] else f"{self.store.root}/{entry['path']}"
        )
        ranges = KeyRanges(tuple(map(tuple, entry["ranges"])))
        return Folder(path, ranges, entry["trimmed"], entry["flat"])


class Transaction(Snapshot):
    """The uncommitted next version of a store. Its writes are visible only to it until commit."""

    def attach(self, folder: str) -> None:
        """Register the datasets of a plain folder or another store. This store must be new."""
        if self.version:
            raise ValueError(f"The store at {self.store.root} is already in use")
        source = _load_snapshot(self.spark, folder)
        self.datasets, self.counters = source.datasets, source.counters
        self.batches = source.batches

    def write(self, changes: Mapping[str, DataFrame | Change]) -> None:
        """Write several datasets concurrently. A DataFrame overwrites its entire dataset."""

        def write_dataset(name: str) -> None:
            change = changes[name]
            (self._replace if isinstance(change, DataFrame) else self._apply)(
                name, change
            )

        map_concurrently(self.spark, write_dataset, changes)

    def write_ranges(self, name: str, ranges: KeyRanges, rows: DataFrame) -> None:
        """Overwrite the given key ranges of a dataset with ``rows``, which must lie within them."""
        if ranges:
            dataset = self.datasets.get(name, Dataset(rows.schema))
            rows = repartition_by_key_range(
                rows, like=dataset.within(ranges).read(self.spark)
            )
            staged = Folder(self.stage(name, rows), ranges)
            self.datasets[name] = replace(
                dataset.within(~ranges).plus(staged), schema=rows.schema
            )

    def write_partitioned(self, name: str, rows: DataFrame, partition_col: str) -> str:
        """Overwrite a dataset, partitioned by ``partition_col``, and return the output path."""
        path = self.stage(name, rows, [partition_col])
        self.datasets[name] = Dataset(rows.schema, (Folder(path, flat=False),))
        return path

    def clear(self, name: str, schema: StructType) -> None:
        """Replace a dataset with an empty one that has the given schema."""
        self.datasets[name] = Dataset(schema)

    def stage(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        """Write rows to a new folder that no dataset references yet, and return its path."""
        folder = f"{self.store.root}/{name}/v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(folder, partitionBy=list(partition_by) or None)
        return folder

    def _replace(self, name: str, rows: DataFrame) -> None:
        self.write_ranges(name, ALL_KEYS, rows)
        if name in self.counters:
            self._advance(
                name, KeyRanges.covering(self.read(name), TABLES[name].id_column)
            )

    def _apply(self, name: str, change: Change) -> None:
        dataset = self.datasets[name] if name in self else Dataset(change.added.schema)
        if change.edit is None:
            path = self.stage(
                name, change.apply(empty_dataframe(self.spark, dataset.schema))
            )
            staged_df = read_folders(self.spark, dataset.schema, [path])
            ranges = KeyRanges.covering(staged_df, dataset.key)
            self.datasets[name] = dataset.plus(Folder(path, ranges))
        else:
            ranges = KeyRanges.covering(change.keys(dataset.key), dataset.key)
            self.write_ranges(name, ranges, change.apply(self.read(name, ranges)))
        if change.added is not None:
            self._advance(name, ranges)

    def _advance(self, name: str, ranges: KeyRanges) -> None:
        dataset = self.datasets[name]
        self.datasets[name] = replace(
            dataset, highest=max(dataset.highest, ranges.highest)
        )
        if name in self.counters:
            self.counters[name] = max(self.counters[name], ranges.highest)


class Store:
    """A versioned store at ``root``. A store that doesn't exist yet reads as nine empty tables."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = HadoopPath(spark, root).qualified()

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, which defaults to the latest committed version."""
        return Snapshot(
            self, self._read_manifest(self._latest() if version is None else version)
        )

    def read(self, name: str) -> DataFrame:
        """Read a dataset at the latest version."""
        return self.snapshot().read(name)

    def tables(self) -> Tables:
        """Return the nine tables at the latest version."""
        return self.snapshot().tables()

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes as one version, unless it raises or writes nothing.

        Intermediate results computed inside the block are cleaned up on exit, so read from the
        store afterwards.
        """
        with _writer_locks.setdefault(self.root, threading.RLock()), scratch_scope():
            tx = Transaction(self, self._read_manifest(self._latest()))
            base_manifest = tx.manifest()
            yield tx
            if tx.manifest() != base_manifest:
                self._publish(tx)

    def attach(self, folder: str) -> Store:
        """Initialize a new store from a plain folder of tables or another store, without copying.

        The source files are not validated, are never modified, and must stay in place.
        """
        with self.transaction() as tx:
            tx.attach(folder)
        return self

    def _publish(self, tx: Transaction) -> None:
        tx.version += 1
        if not self._manifest(tx.version).create_text(json.dumps(tx.manifest())):
            raise ConcurrentWriteError(f"{self.root} already has version {tx.version}")
        _log.info("Published version %d of %s", tx.version, self.root)

    def _latest(self) -> int:
        """Find the latest version. Versions have no gaps, so binary search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not self._manifest(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _manifest(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/_versions/{version:010}.json")

    def _read_manifest(self, version: int) -> dict:
        return json.loads(self._manifest(version).read_text()) if version else {}


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the current tables of a store or a plain folder."""
    return _load_snapshot(spark, folder).tables()


def repartition_by_key_range(rows: DataFrame, like: DataFrame) -> DataFrame:
    """Range-partition and sort ``rows`` by key if their source, ``like``, is large.

    A join scatters adjacent keys across all output files, which would defeat data skipping.
    """
    if estimated_bytes(like) <= KEY_RANGES_BYTES:
        return rows
    # Include the second column to spread a hot key across partitions.
    return rows.repartitionByRange(*rows.columns[:2]).sortWithinPartitions(
        rows.columns[0]
    )


def _load_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    snapshot = Store(spark, folder).snapshot()
    if not snapshot.version:
        for name, table in TABLES.items():
            table_folder = Folder(table_path(snapshot.store.root, name), flat=False)
            snapshot.datasets[name] = Dataset(table.schema, (table_folder,))
    return snapshot
