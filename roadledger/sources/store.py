"""Versioned Parquet tables that stay readable if a job is interrupted and let it resume on restart."""

import os
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, substring_index

from roadledger.operators.columns import conform_to_schema, add_missing_columns
from roadledger.operators.joins import null_safe_join, null_safe_semi_join
from roadledger.schemas import INT, TABLES, Table, build_schema
from roadledger.sources.files import HadoopFiles
from roadledger.sources.versions import Version, Versions

Location = str | os.PathLike

_INPUTS_MARKER = "_INPUTS"
_APPEND = "append"
_EXTEND = "extend"
_UPSERT = "upsert"
_REPLACE = "replace"
_COMPACT = "compact"
_BUCKETED = "bucketed"

# Each folder adds read overhead, so the newer, smaller ones are merged before a table exceeds this limit.
MAX_LIVE_FOLDERS = 16

# Number of hash buckets used to cluster tables that are looked up by key. Each file holds only a few buckets.
KEY_BUCKETS = 16_384

_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.bloom.filter.enabled#_bucket": True,
    "parquet.bloom.filter.expected.ndv#_bucket": KEY_BUCKETS,
    # Each version has its own commit marker, so _SUCCESS is not needed.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}


class Store:
    """Tables under `root`, each made up of its last full snapshot and the immutable versions written since.

    A table with no snapshot starts from the read-only `<inputs>/<name>.parquet`, or empty if there is none.

    Every write takes an optional `step` as an idempotency key: the write is skipped if the table already has a
    committed version for that step. This lets crawls resume and streams replay a batch safely.
    Writes return the rows they wrote, read back from storage.
    """

    def __init__(
        self, spark: SparkSession, root: Location, inputs: Location | None = None
    ):
        self.spark = spark
        self.root = os.fspath(root).rstrip("/")
        self.inputs = os.fspath(inputs) if inputs else None
        self._files = HadoopFiles(spark)
        if self.inputs and not self._files.exists(self.inputs):
            raise FileNotFoundError(f"no input folder {inputs}")

    @classmethod
    def open(
        cls, spark: SparkSession, root: Location, inputs: Location | None = None
    ) -> "Store":
        """Open or create a persistent store. The input path is saved because tables may still depend on it."""
        store = cls(spark, root, inputs)
        marker_path = f"{store.root}/{_INPUTS_MARKER}"
        requested_inputs = store._files.absolute(store.inputs) if inputs else ""
        if not store._files.exists(marker_path):
            store._files.write_note(marker_path, requested_inputs)
        saved_inputs = store._files.read_note(marker_path)
        if requested_inputs not in ("", saved_inputs):
            raise ValueError(
                f"{root} was started from {saved_inputs or 'nothing'}, not from {requested_inputs}"
            )
        return cls(spark, root, saved_inputs)

    def read(self, table: Table, keys: Column | None = None) -> DataFrame:
        """Read the current state of the table. Later writes do not affect the result.

        `keys` is a predicate on key columns only. Unlike a filter on the result, it also skips other keys' upserts.
        """
        return self._combine(table, self._live(table), keys=keys)

    def keys(self, table: Table) -> DataFrame:
        """Return all keys, possibly with duplicates. Upserts never remove keys, so no merge is needed."""
        return self._scan(table, self._live(table)).select(*table.key)

    def look_up(self, table: Table, lookup_keys: DataFrame) -> DataFrame:
        """Return the rows matching `lookup_keys`. In a compacted table, row groups that cannot match are skipped."""
        live, buckets = self._live(table), None
        if live and _write_kind(live[0]) == _BUCKETED:
            buckets = [
                bucket
                for (bucket,) in lookup_keys.select(_bucket(table)).distinct().collect()
            ]
        return null_safe_semi_join(
            self._combine(table, live, buckets), lookup_keys, table.key
        )

    def revision(self, table: Table) -> int:
        """Return the latest committed version number, which increases with every write, or 0 if there is none."""
        return max(
            (version.number for version in self.versions(table.name).complete()),
            default=0,
        )

    def last_step(self, table: Table) -> str:
        """Return the step name of the table's latest write, or an empty string."""
        return "".join(map(_step_name, self.versions(table.name).complete()[-1:]))

    def added_since(self, table: Table, revision: int) -> DataFrame | None:
        """Return rows inserted with new keys since `revision`, or None if the table may have changed in other ways."""
        newer = [
            version
            for version in self.versions(table.name).complete()
            if version.number > revision
        ]
        none_expired = all(
            version.number == revision + offset
            for offset, version in enumerate(newer, 1)
        )
        if none_expired and all(_write_kind(version) == _EXTEND for version in newer):
            return self._scan(
                table, [version for version in newer if _merged_from(version) is None]
            )
        return None

    def changed_since(
        self, table: Table, revision: int, only_superseded: bool = True
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows at `revision` that have been superseded, and the current rows written since.

        All other rows are unchanged. A row rewritten with identical values appears in both DataFrames.
        If `only_superseded` is False, the first DataFrame has all rows at `revision`, plus a `superseded` flag.
        """
        old_versions = self._live(table, revision)
        live = self._live(table)
        rewritten = live[: len(old_versions)] != old_versions
        new_versions = live if rewritten else live[len(old_versions) :]
        old_rows = self._combine(table, old_versions)
        if not rewritten and (
            upserts := [
                version for version in new_versions if _write_kind(version) == _UPSERT
            ]
        ):
            upserted_keys = (
                self._scan(table, upserts)
                .select(*table.key)
                .distinct()
                .withColumn("superseded", lit(True))
            )
            old_rows = null_safe_join(
                old_rows, upserted_keys, table.key, "left"
            ).fillna(False, subset=["superseded"])
        else:
            old_rows = old_rows.withColumn("superseded", lit(rewritten))
        if only_superseded:
            old_rows = old_rows.filter("superseded").drop("superseded")
        return old_rows, self._combine(table, new_versions)

    def sql(
        self,
        statement: str,
        parameters: Mapping[str, object] | None = None,
        tables: Sequence[Table] = TABLES,
    ) -> DataFrame:
        """Run a statement over temporary views of the tables. `:name` parameters are bound as values, never as SQL."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)
        return self.spark.sql(statement, args=dict(parameters or {}))

    def append(
        self, table: Table, rows: DataFrame, step: str | None = None
    ) -> DataFrame:
        """Append rows by column name, filling missing columns with nulls and dropping those not in the schema."""
        return self._write(table, _APPEND, conform_to_schema(rows, table.schema), step)

    def append_whole(
        self, table: Table, rows: DataFrame, step: str | None = None
    ) -> DataFrame:
        """Like `append`, but also store and return columns not in the schema. `read` omits those columns."""
        return self._write(
            table, _APPEND, add_missing_columns(rows, table.schema), step
        )

    def add_new(
        self, table: Table, rows: DataFrame, step: str | None = None
    ) -> DataFrame:
        """Insert rows whose keys are known to be unique and not yet stored. A compact table stays compact."""
        return self._write(table, _EXTEND, conform_to_schema(rows, table.schema), step)

    def extend(
        self, table: Table, rows: DataFrame, step: str | None = None
    ) -> DataFrame:
        """Insert rows with `add_new`, skipping keys that already exist. `rows` must have one row per key."""
        # Filtering to the incoming keys lets Spark check a small batch without shuffling the table's keys.
        existing_keys = null_safe_join(
            self.read(table).select(*table.key), rows, table.key, "left_semi"
        )
        if not self.is_compact(table):
            existing_keys = existing_keys.distinct()
        return self.add_new(
            table, null_safe_join(rows, existing_keys, table.key, "left_anti"), step
        )

    def upsert(
        self, table: Table, rows: DataFrame, step: str | None = None
    ) -> DataFrame:
        """Insert rows, replacing all stored rows with matching keys. Only the incoming rows are written."""
        kind = _COMPACT if table.looked_up and not self._live(table) else _UPSERT
        return self._write(table, kind, conform_to_schema(rows, table.schema), step)

    def replace(
        self, table: Table, rows: DataFrame, step: str | None = None
    ) -> DataFrame:
        """Overwrite the table with `rows`. Columns not in the schema are stored and returned, but `read` omits them."""
        return self._write(
            table, _REPLACE, add_missing_columns(rows, table.schema), step
        )

    def compact(
        self,
        table: Table,
        dedup: Callable[[DataFrame], DataFrame],
        step: str | None = None,
    ) -> DataFrame:
        """Rewrite the table by applying `dedup`, which must return one row per key."""
        return self._write(table, _COMPACT, dedup(self.read(table)), step)

    def is_compact(self, table: Table) -> bool:
        """Return whether the table is known to have one row per key, so readers can skip deduplication."""
        return all(
            _write_kind(version) in (_COMPACT, _BUCKETED, _EXTEND, _UPSERT)
            for version in self._live(table)
        )

    def is_rewritten(self, table: Table) -> bool:
        """Return whether the table has a full snapshot and so no longer depends on the input folder."""
        return any(
            _is_full_snapshot(version)
            for version in self.versions(table.name).complete()
        )

    def versions(self, name: str) -> Versions:
        """Return the versions of a table or other stored output, such as a release or a model."""
        return Versions(self._files, f"{self.root}/{name}")

    def superseded(self, table: Table) -> list[str]:
        """List the version folders that new reads no longer need. They can be expired between runs."""
        live = self._live(table)
        return [
            version.path
            for version in self.versions(table.name).complete()
            if version not in live
        ]

    def _live(self, table: Table, revision: int | None = None) -> list[Version]:
        input_path = f"{self.inputs}/{table.name}.parquet"
        live = (
            [Version(0, _APPEND, input_path)]
            if self.inputs and self._files.exists(input_path)
            else []
        )
        for version in self.versions(table.name).complete():
            if revision is not None and version.number > revision:
                break
            first_covered = (
                0
                if _is_full_snapshot(version)
                else _merged_from(version) or version.number
            )
            live = [
                *(earlier for earlier in live if earlier.number < first_covered),
                version,
            ]
        return live

    def _combine(
        self,
        table: Table,
        versions: Sequence[Version],
        buckets: Sequence[int] | None = None,
        keys: Column | None = None,
    ) -> DataFrame:
        """Merge successive versions on read, dropping rows superseded by a later upsert of the same key."""

        def scan(
            selected_versions: Sequence[Version],
            bucket_ids: Sequence[int] | None = None,
        ) -> DataFrame:
            rows = self._scan(table, selected_versions, bucket_ids)
            return rows if keys is None else rows.filter(keys)

        upserts = [
            version for version in versions[1:] if _write_kind(version) == _UPSERT
        ]
        if not upserts:
            return scan(versions, buckets)
        delta_start = versions.index(upserts[0])
        upserted = scan(upserts)
        delta = scan(versions[delta_start:])
        if len(upserts) > 1:
            key = struct(*table.key)
            version_number = substring_index("_metadata.file_path", "/", -2).substr(
                1, 8
            )
            key_versions = upserted.select(
                key.alias("_key"), version_number.alias("_changed_in")
            )
            is_superseded = (key == col("_key")) & (
                col("_written_in") < col("_changed_in")
            )
            # A key written daily appears in every upsert. Shuffle those duplicates; broadcast only distinct keys.
            versioned = delta.withColumn("_written_in", version_number)
            delta = versioned.join(
                key_versions.hint("merge"), is_superseded, "left_anti"
            ).drop("_written_in")
            upserted = upserted.select(*table.key).distinct()
        return null_safe_join(
            scan(versions[:delta_start], buckets), upserted, table.key, "left_anti"
        ).union(delta)

    def _scan(
        self,
        table: Table,
        versions: Sequence[Version],
        buckets: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read the versions without resolving upserts. `buckets`, if given, filters only the first version."""
        if not versions:
            return conform_to_schema(self.spark.range(0).select(), table.schema).limit(
                0
            )
        if buckets is None:
            return self.spark.read.schema(table.schema).parquet(
                *(version.path for version in versions)
            )
        base = self.spark.read.schema(build_schema(*table.schema, _bucket=INT)).parquet(
            versions[0].path
        )
        pruned = base.filter(
            f"_bucket IN ({', '.join(map(str, buckets)) or 'NULL'})"
        ).drop("_bucket")
        return pruned.union(self._scan(table, versions[1:]))

    def _merge_folders(self, table: Table) -> None:
        """Merge the newest folders, starting from the oldest one that is no larger than all later ones combined.

        A row is rewritten only when its folder roughly doubles in size, so large tables are rarely rewritten.
        """
        live = self._live(table)
        if len(live) < MAX_LIVE_FOLDERS:
            return
        sizes = [self._files.size(version.path) for version in live]
        start = next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            len(live) - 2,
        )
        kinds = {_write_kind(version) for version in live[start:]}
        if start == 0 or {_APPEND, _UPSERT} <= kinds:
            self._create(
                table,
                _COMPACT if self.is_compact(table) else _REPLACE,
                self.read(table),
            )
        else:
            kind = next(kind for kind in (_UPSERT, _APPEND, _EXTEND) if kind in kinds)
            self._create(
                table,
                kind,
                self._combine(table, live[start:]),
                f"-{live[start].number}",
            )

    def _write(
        self, table: Table, kind: str, rows: DataFrame, step: str | None
    ) -> DataFrame:
        _check_types(table, rows)
        committed = self.versions(table.name).complete()
        path = step and next(
            (version.path for version in committed if _step_name(version) == step), None
        )
        if not path:
            if (
                kind in (_APPEND, _EXTEND, _UPSERT)
                and len(committed) + 1 >= MAX_LIVE_FOLDERS
            ):
                self._merge_folders(table)
            path = self._create(table, kind, rows, f".{step}" if step else "")
        return self.spark.read.schema(rows.schema).parquet(path)

    def _create(
        self, table: Table, kind: str, rows: DataFrame, suffix: str = ""
    ) -> str:
        if kind == _COMPACT and table.looked_up:
            bucketed = rows.withColumn("_bucket", _bucket(table)).hint(
                "rebalance", "_bucket"
            )
            kind = _BUCKETED
            rows = bucketed.sortWithinPartitions("_bucket")
        with self.versions(table.name).create(kind + suffix) as path:
            rows.write.options(**_WRITE_OPTIONS).parquet(path)
        return path


# Version labels have the form "<kind>", "<kind>-<first merged version>" or "<kind>.<step>".


def _write_kind(version: Version) -> str:
    return version.label.partition(".")[0].partition("-")[0]


def _merged_from(version: Version) -> int | None:
    start_version = version.label.partition(".")[0].partition("-")[2]
    return int(start_version) if start_version else None


def _step_name(version: Version) -> str:
    return version.label.partition(".")[2]


def _is_full_snapshot(version: Version) -> bool:
    return _write_kind(version) in (_REPLACE, _COMPACT, _BUCKETED)


def _bucket(table: Table) -> Column:
    key_columns = (col(name).cast(table.schema[name].dataType) for name in table.key)
    return pmod(F.hash(*key_columns), lit(KEY_BUCKETS))


def _check_types(table: Table, rows: DataFrame) -> None:
    """Raise TypeError if column types differ from the table schema, since later reads could not decode them."""
    actual_types = dict(rows.dtypes)
    for field in table.schema:
        expected_type = field.dataType.simpleString()
        if actual_types.get(field.name) != expected_type:
            raise TypeError(
                f"{table.name}.{field.name} is {expected_type}, not {actual_types.get(field.name)}"
            )
