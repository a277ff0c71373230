"""Versioned Parquet tables with atomic commits.

Spark's built-in overwrite deletes the old files before the new ones exist. Here every write goes to a new
directory and becomes visible only when a small numbered manifest listing the table's directories is committed::

    <table>/data/<write id>/[<column>_part=<name>/]part-*.parquet
    <table>/_versions/<number>.json

An append or upsert writes only its own rows, as a new *segment*; rows superseded by an upsert are filtered out at read
time (merge-on-read). Segments are compacted once the later ones reach their size, so both the segment count and the
number of times a row is rewritten grow logarithmically with table size.

Files are never deleted: open readers keep their snapshot, and a partial write is never visible.
A table supports one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)

from tilth.operators.joins import (
    estimate_size_bytes,
    lookup_join,
    selective_anti_join,
    selective_semi_join,
)
from tilth.session import get_broadcast_threshold
from tilth.sources.files import HadoopFolder
from tilth.sources.scratch import checkpoint_with_metrics

DATA, VERSIONS = "data", "_versions"
# Metadata columns in later segments: the version that wrote the row and, for upserts, the tombstone flag.
WRITTEN_IN, DELETES = "_written_in", "_deletes"
SEGMENTS_PER_MERGE = 6
# Approximate broadcast size of one key column, per row.
KEY_COLUMN_BYTES = 24
# Matches a partition directory named after an ISO date, or the null partition, whose hash is 2A.
_DATE_PARTITION_PATTERN = re.compile(r"=(\d{4}-\d\d-\d\d|2A)$")

# Computes the new contents of the selected partitions from their existing rows and the changes.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class TableNotFoundError(LookupError):
    """No table has been published at the path, or the requested version does not exist."""


class SchemaMismatchError(ValueError):
    """The DataFrame's schema does not match the target table's."""


@dataclass(frozen=True)
class IdempotencyKey:
    """Identifies an input so that it is written to a table only once, even if the write is retried.

    Inputs from the same ``source`` must be written in ``sequence`` order.
    """

    source: str
    sequence: int = 0


@dataclass(frozen=True)
class Partitioning:
    """Partition spec: one directory per value of ``column`` or, if ``buckets`` is set, per hash bucket.

    The column is also stored in the data files, because directory names alone cannot distinguish null
    from the empty string, turn ``01`` into a number and fail on long strings.

    With ``rebalance``, rows are shuffled before a write so that small partitions get one file and
    large ones many. Disable it if the data is already clustered by partition.
    """

    column: str
    buckets: int | None = None
    rebalance: bool = True

    def name_of(self, value: Column) -> Column:
        """Return the partition name for ``value``.

        This is the bucket number if bucketed, the value itself if path-safe, or else a safe substring plus a hash.
        """
        if self.buckets:
            return pmod(xxhash64(value), lit(self.buckets)).cast("string")
        text = value.cast("string")
        sanitized = regexp_extract(text, "[A-Za-z0-9_-]{1,64}", 0)
        return when((sanitized == text) & (sanitized != ""), text).otherwise(
            concat_ws("~", sanitized, F.hex(xxhash64(text)))
        )


@dataclass(frozen=True)
class Segment:
    """Metadata for one write: its directories, its row count, and whether it can replace or delete older rows."""

    folders: list[str]
    rows: int
    has_upserts: bool = False


@dataclass(frozen=True)
class Version:
    """A table snapshot. ``keys`` are its upsert keys; ``published_at`` is None for an uncommitted draft."""

    number: int
    write_id: str
    published_at: str | None
    rows_written: int
    columns: dict[str, str]
    partitioning: Partitioning | None
    segments: list[Segment]
    keys: list[str]
    receipts: dict[str, int]

    @property
    def folders(self) -> list[str]:
        return [folder for segment in self.segments for folder in segment.folders]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def holds(self, idempotency_key: IdempotencyKey | None) -> bool:
        return (
            idempotency_key is not None
            and self.receipts.get(idempotency_key.source, -1)
            >= idempotency_key.sequence
        )


class Table:
    """A versioned table at ``path``.

    ``partitioning`` applies when the table is created or overwritten; other writes keep the existing partitioning.
    Every write returns the resulting current version. A write is a no-op if its idempotency key, ``once``,
    has already been committed.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ):
        self.spark = spark
        self.path = path
        self.partitioning = partitioning
        self._folder = HadoopFolder(spark, path)

    def current(self) -> Version | None:
        count = self._count_versions()
        return self._load_version(count - 1) if count else None

    def version(self, number: int | None = None) -> Version:
        """Return the given version, defaulting to the current one."""
        count = self._count_versions()
        if not count:
            raise TableNotFoundError(f"nothing is published at {self.path}")
        if number is not None and not 0 <= number < count:
            raise TableNotFoundError(f"{self.path} has no version {number}")
        return self._load_version(count - 1 if number is None else number)

    def history(self) -> list[Version]:
        return [self._load_version(number) for number in range(self._count_versions())]

    def read(
        self, number: int | None = None, only: Sequence | None = None
    ) -> DataFrame:
        """Read a version of the table. ``only`` lists the partition values to read; other partitions are pruned."""
        version = self.version(number)
        if only is None:
            return self.rows_of(version)
        partition_names = self._partitions_named(version.partitioning, only)
        df = self.rows_of(
            _prune_partitions(version, lambda name: name in partition_names)
        )
        return df.filter(_null_safe_isin(version.partitioning.column, only))

    def rows_of(self, version: Version) -> DataFrame:
        """Read the rows of a published version or a draft."""
        if not any(segment.has_upserts for segment in version.segments):
            return self._scan(version.schema, version)
        return (
            self._in_force(version)
            .filter(~col(DELETES).eqNullSafe(True))
            .drop(WRITTEN_IN, DELETES)
        )

    def written_by(self, version: Version, deleted: str | None = None) -> DataFrame:
        """Read only the rows written by ``version``. ``deleted`` names an output column for the tombstone flag."""
        increment = replace(
            version, segments=version.segments[-1:] if version.rows_written else []
        )
        df = self._scan(f"{version.schema}, {DELETES} boolean", increment)
        return df.withColumnRenamed(DELETES, deleted) if deleted else df.drop(DELETES)

    def unused_folders(self, keep: int) -> list[str]:
        """List the data directories referenced only by versions older than the last ``keep``.

        They can be removed once no reader has such a version open. In-progress writes are never listed.
        """
        if keep < 1:
            raise ValueError("the current version has to be kept")
        history = self.history()
        retained_folders = {
            folder for version in history[-keep:] for folder in version.folders
        }
        older_folders = {
            folder for version in history[:-keep] for folder in version.folders
        }
        return [
            f"{self.path}/{folder}"
            for folder in sorted(older_folders - retained_folders)
        ]

    def draft(
        self,
        df: DataFrame,
        *,
        replace_schema: bool = False,
        once: IdempotencyKey | None = None,
        all_in: str | None = None,
    ) -> Version:
        """Stage the files for an ``overwrite``. They are invisible to readers until the draft is passed to ``publish``."""
        base = self.current()
        if base and not replace_schema:
            df = _enforce_schema(df, base)
        number = base.number + 1 if base else 0
        empty_draft = Version(
            number,
            "",
            None,
            0,
            dict(df.dtypes),
            self.partitioning,
            [],
            [],
            _idempotency_entry(once),
        )
        return self._add(empty_draft, df, all_in=all_in)

    def publish(self, draft: Version) -> Version:
        """Commit a draft as the current version. Raises ``FileExistsError`` if the table changed after staging."""
        version = replace(draft, published_at=datetime.now(timezone.utc).isoformat())
        self._folder.create_text(
            _version_file(version.number), json.dumps(asdict(version), indent=1)
        )
        return version

    def overwrite(
        self,
        df: DataFrame,
        *,
        replace_schema: bool = False,
        once: IdempotencyKey | None = None,
        all_in: str | None = None,
    ) -> Version:
        """Replace all rows. Schema changes are rejected unless ``replace_schema`` is set.

        If all rows share one partition value, pass it as ``all_in`` to avoid sorting by the partition column.
        """
        if once and (base := self.current()) and base.holds(once):
            return base
        return self.publish(
            self.draft(df, replace_schema=replace_schema, once=once, all_in=all_in)
        )

    def append(self, df: DataFrame, *, once: IdempotencyKey | None = None) -> Version:
        return self.rewrite(
            _match_no_partitions, df, lambda existing_df, new_df: new_df, once=once
        )

    def compact(self) -> Version:
        """Rewrite the table into fewer files, typically after many small appends."""
        return self.rewrite(
            _match_all_partitions,
            self.read(),
            lambda existing_df, new_df: existing_df.hint("rebalance"),
        )

    def replace_partitions(self, df: DataFrame, values: Sequence) -> Version:
        """Overwrite the rows whose partition value is in ``values`` with the matching rows of ``df``."""
        partitioning = self.version().partitioning
        partition_names = self._partitions_named(partitioning, values)
        predicate = _null_safe_isin(partitioning.column, values)
        return self.rewrite(
            lambda name: name in partition_names,
            df.filter(predicate),
            lambda existing_df, new_df: existing_df.filter(~predicate).unionByName(
                new_df
            ),
        )

    def upsert(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        *,
        deleted: str | None = None,
        once: IdempotencyKey | None = None,
    ) -> Version:
        """Replace the existing rows that match a change on ``keys``, and insert the remaining changes.

        ``deleted`` names a boolean column of ``changes_df`` that flags keys to delete; if a key also has a non-delete
        change, that row is kept. A null flag inserts the row without replacing anything. Key matching is null-safe.
        A change must have the same partition value as the rows it replaces. Existing rows are not read.
        """
        changes_df = (
            changes_df.withColumnRenamed(deleted, DELETES)
            if deleted
            else changes_df.withColumn(DELETES, lit(False))
        )
        base = self.current()
        if not base:
            return self.overwrite(
                changes_df.filter(~col(DELETES).eqNullSafe(True)).drop(DELETES),
                once=once,
            )
        if base.holds(once):
            return base
        if set(base.keys) != set(keys) and any(
            segment.has_upserts for segment in base.segments
        ):
            raise ValueError(
                f"{self.path} has upserts by {base.keys}; compact it before using other keys"
            )
        draft = replace(self._successor(base, once), keys=list(keys))
        return self.publish(
            self._add(
                draft, _enforce_schema(changes_df, base, DELETES), has_upserts=True
            )
        )

    def fold(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        reduce_fn: Callable[[DataFrame], DataFrame],
        *,
        once: IdempotencyKey | None = None,
    ) -> Version:
        """Merge partial aggregates, one row per key, into the table. ``reduce_fn`` combines rows with the same key.

        Only affected partitions are scanned, and only changed keys are shuffled and written.
        """
        base = self.current()
        if not base or base.holds(once):
            return self.overwrite(changes_df, once=once)
        partition_expr = (
            base.partitioning.name_of(col(base.partitioning.column))
            if base.partitioning
            else lit("")
        )
        changes_df = _enforce_schema(changes_df, base)
        changes_df, metrics = checkpoint_with_metrics(
            changes_df,
            partitions=collect_set(partition_expr),
            key_bytes=estimate_size_bytes(keys),
        )
        partition_names = set(metrics["partitions"])
        existing_df = selective_semi_join(
            self.rows_of(_prune_partitions(base, lambda name: name in partition_names)),
            changes_df,
            keys,
            metrics["key_bytes"],
        )
        return self.upsert(
            reduce_fn(existing_df.unionByName(changes_df)), keys, once=once
        )

    def rewrite(
        self,
        partition_filter: Callable[[str], bool],
        changes_df: DataFrame,
        merge_fn: MergeFunction,
        *,
        once: IdempotencyKey | None = None,
    ) -> Version:
        """Replace the partitions whose name matches ``partition_filter`` with ``merge_fn(existing_df, changes_df)``."""
        base = self.current()
        if not base:
            return self.overwrite(merge_fn(changes_df.limit(0), changes_df), once=once)
        if base.holds(once):
            return base
        merged_df = _enforce_schema(
            merge_fn(
                self.rows_of(_prune_partitions(base, partition_filter)), changes_df
            ),
            base,
        )
        return self.publish(
            self._add(
                self._successor(
                    _prune_partitions(base, lambda name: not partition_filter(name)),
                    once,
                ),
                merged_df,
            )
        )

    def _successor(self, base: Version, once: IdempotencyKey | None) -> Version:
        """Create the next draft from ``base``, compacting its trailing segments once enough have accumulated."""
        draft = replace(
            base,
            number=base.number + 1,
            published_at=None,
            receipts=base.receipts | _idempotency_entry(once),
        )
        sizes = [segment.rows for segment in base.segments]
        merge_start = next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            len(sizes),
        )
        if len(sizes) - merge_start < SEGMENTS_PER_MERGE:
            return draft
        retained = replace(draft, segments=base.segments[:merge_start])
        to_compact = replace(base, segments=base.segments[merge_start:])
        if not retained.segments:
            return self._add(retained, self.rows_of(to_compact))
        has_upserts = any(segment.has_upserts for segment in to_compact.segments)
        return self._add(retained, self._in_force(to_compact), has_upserts)

    def _add(
        self,
        draft: Version,
        df: DataFrame,
        has_upserts: bool = False,
        all_in: str | None = None,
    ) -> Version:
        """Write ``df`` as a new segment of the draft, counting its rows in the same pass."""
        self._folder.make(VERSIONS)
        write_id = uuid.uuid4().hex
        partitioning = draft.partitioning
        partition_columns = []
        if draft.segments and WRITTEN_IN not in df.columns:
            df = df.withColumn(WRITTEN_IN, lit(draft.number))
        folder = f"{DATA}/{write_id}"
        observation = Observation()
        output_path = f"{self.path}/{folder}"
        if all_in is not None:
            (partition_name,) = self._partitions_named(partitioning, [all_in])
            output_path += f"/{partitioning.column}_part={partition_name}"
        elif partitioning:
            partition_columns = [f"{partitioning.column}_part"]
            df = df.withColumn(
                partition_columns[0], partitioning.name_of(col(partitioning.column))
            )
            if partitioning.rebalance:
                df = df.hint("rebalance", *partition_columns)

        observed_df = df.observe(observation, F.count("*").alias("rows"))
        observed_df.write.partitionBy(partition_columns).parquet(output_path)
        written_folders = (
            [f"{folder}/{name}" for name in self._folder.subfolders(folder)]
            if partitioning
            else [folder]
        )
        row_count = observation.get["rows"]
        new_segments = (
            [Segment(written_folders, row_count, has_upserts)] if row_count else []
        )
        return replace(
            draft,
            write_id=write_id,
            rows_written=row_count,
            segments=draft.segments + new_segments,
        )

    def _in_force(self, version: Version) -> DataFrame:
        """Return the rows and tombstones not superseded by a later upsert, with ``WRITTEN_IN`` and ``DELETES``."""
        schema = f"{version.schema}, {WRITTEN_IN} int, {DELETES} boolean"
        upsert_segments = [
            segment for segment in version.segments if segment.has_upserts
        ]
        last_upsert_index = (
            version.segments.index(upsert_segments[-1]) if upsert_segments else 0
        )

        def scan_segments(segments: list[Segment]) -> DataFrame:
            return self._scan(schema, replace(version, segments=segments))

        if not last_upsert_index:
            return scan_segments(version.segments)
        changes_df = scan_segments(upsert_segments).filter(col(DELETES).isNotNull())
        latest_changes_df = changes_df.groupBy(*version.keys).agg(
            F.max(WRITTEN_IN).alias("_changed_in")
        )
        is_superseded = coalesce(WRITTEN_IN, lit(-1)) < col("_changed_in")
        if sum(segment.rows for segment in upsert_segments) * len(
            version.keys
        ) * KEY_COLUMN_BYTES <= get_broadcast_threshold(self.spark):
            return lookup_join(
                scan_segments(version.segments),
                latest_changes_df,
                version.keys,
                "left_anti",
                provided=is_superseded,
            )
        # Rows from the last upsert onward cannot have been superseded, so they skip the anti join.
        earlier_df = selective_anti_join(
            scan_segments(version.segments[:last_upsert_index]),
            latest_changes_df,
            version.keys,
            provided=is_superseded,
        )
        return earlier_df.unionByName(
            scan_segments(version.segments[last_upsert_index:])
        )

    def _scan(self, schema: str, version: Version) -> DataFrame:
        """Scan a version's files. Partition dates come from directory names, so any filter on them prunes partitions."""
        paths = [f"{self.path}/{folder}" for folder in version.folders]
        column = version.partitioning and version.partitioning.column
        if not (
            paths
            and version.columns.get(column) == "date"
            and all(map(_DATE_PARTITION_PATTERN.search, paths))
        ):
            return (
                self.spark.read.schema(schema)
                .option("recursiveFileLookup", True)
                .parquet(*paths)
            )
        # Each write has its own directory between the base path and the partitions, which Spark rejects by default.
        reader = self.spark.read.options(
            basePath=f"{self.path}/{DATA}", ignoreInvalidPartitionPaths=True
        )
        df = reader.schema(f"{schema}, `{column}_part` string").parquet(*paths)
        return df.withColumn(column, col(f"{column}_part").try_cast("date")).drop(
            f"{column}_part"
        )

    def _partitions_named(
        self, partitioning: Partitioning | None, values: Sequence
    ) -> set[str]:
        if not partitioning:
            raise ValueError(f"{self.path} is not partitioned")
        name_exprs = [partitioning.name_of(lit(value)) for value in values]
        return set(self.spark.range(1, numPartitions=1).select(*name_exprs).first())

    def _count_versions(self) -> int:
        """Count the versions. Their numbers are contiguous, so a binary search avoids listing every manifest."""
        low, high = -1, 0
        while self._folder.exists(_version_file(high)):
            low, high = high, 2 * high + 1
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if self._folder.exists(_version_file(mid)) else (low, mid)
            )
        return high

    def _load_version(self, number: int) -> Version:
        manifest = json.loads(self._folder.read_text(_version_file(number)))
        partitioning = manifest.pop("partitioning")
        # Legacy manifests predate segments and list only their directories.
        segments = (
            [{"folders": manifest.pop("folders"), "rows": 0}]
            if "folders" in manifest
            else manifest.pop("segments")
        )
        return Version(
            **{"keys": [], **manifest},
            partitioning=partitioning and Partitioning(**partitioning),
            segments=[Segment(**segment) for segment in segments],
        )


def read_table(
    spark: SparkSession, path: str, only: Mapping[str, Sequence] | None = None
) -> DataFrame:
    """Read the current rows at ``path``. Raises ``TableNotFoundError`` if there is no table to read.

    Also supports plain Parquet, Delta tables (requires the connector) and ``.csv`` files with a header,
    whose schema is inferred. ``only`` maps columns to the values to keep; if the table is partitioned by
    one of those columns, the other partitions are pruned before file listing.
    """
    table, only = Table(spark, path), only or {}
    version = (
        table.current() if only and HadoopFolder(spark, path).exists(VERSIONS) else None
    )
    if version and version.partitioning and version.partitioning.column in only:
        df = table.read(version.number, only[version.partitioning.column])
    else:
        df = read_with_idempotency_key(spark, path)[0]
    for column, values in only.items():
        df = df.filter(_null_safe_isin(column, values))
    return df


def read_with_idempotency_key(
    spark: SparkSession, path: str
) -> tuple[DataFrame, IdempotencyKey | None]:
    """Like ``read_table``, but also return an idempotency key for the snapshot, or None if the table is unversioned."""
    folder = HadoopFolder(spark, path)
    if folder.exists() and not folder.exists(VERSIONS):
        if path.endswith(".csv"):
            return spark.read.csv(path, header=True, inferSchema=True, escape='"'), None
        return (
            spark.read.load(
                path, format="delta" if folder.exists("_delta_log") else "parquet"
            ),
            None,
        )
    table = Table(spark, path)
    version = table.version()
    return table.rows_of(version), IdempotencyKey(version.write_id)


def _version_file(number: int) -> str:
    return f"{VERSIONS}/{number:010d}.json"


def _prune_partitions(
    version: Version, partition_filter: Callable[[str], bool]
) -> Version:
    """Return a copy of ``version`` with only the partitions whose name matches ``partition_filter``."""
    segments = [
        replace(
            segment,
            folders=[
                folder
                for folder in segment.folders
                if partition_filter(folder.partition("=")[2])
            ],
        )
        for segment in version.segments
    ]
    return replace(
        version, segments=[segment for segment in segments if segment.folders]
    )


def _match_all_partitions(name: str) -> bool:
    return True


def _match_no_partitions(name: str) -> bool:
    return False


def _idempotency_entry(idempotency_key: IdempotencyKey | None) -> dict[str, int]:
    return {idempotency_key.source: idempotency_key.sequence} if idempotency_key else {}


def _null_safe_isin(column: str, values: Sequence) -> Column:
    matches_non_null = col(column).isNotNull() & col(column).isin(
        [value for value in values if value is not None]
    )
    return (
        matches_non_null | col(column).isNull() if None in values else matches_non_null
    )


def _enforce_schema(df: DataFrame, version: Version, *extra_columns: str) -> DataFrame:
    """Validate column names and types, ignoring ``extra_columns``, and return ``df`` in the table's column order."""
    columns = {
        name: data_type for name, data_type in df.dtypes if name not in extra_columns
    }
    if differences := sorted(columns.items() ^ version.columns.items()):
        raise SchemaMismatchError(
            f"the rows and version {version.number} of the table differ in {differences}"
        )
    return df.select(*version.columns, *extra_columns)
