"""Define and publish the five CSV datasets."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, lit, posexplode
from pyspark.sql.types import StructType

from roadledger.concurrency import run_concurrently
from roadledger.functions.predicates import matches_values, year_at_least
from roadledger.operators.columns import select_strict
from roadledger.operators.dedup import (
    DedupRule,
    first_complaint,
    latest_rating_by_model,
    recall_per_component,
)
from roadledger.operators.ordering import sort_by_keys
from roadledger.operators.sets import union_all
from roadledger.plans.feeds import read_deduplicated
from roadledger.schemas import (
    COMPLAINTS,
    INVESTIGATIONS,
    RATINGS,
    RECALLS,
    VEHICLE_KEY,
    VEHICLE_CATALOG,
    Table,
    build_schema,
)
from roadledger.sources.delimited import write_csv, read_csv
from roadledger.sources.store import Store

FIRST_PUBLISHED_MODEL_YEAR = 2019
RELEASES = "releases"


@dataclass(frozen=True)
class Dataset:
    """A published dataset: its schema, key columns and the function that builds its rows from the store."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    rows: Callable[[Store], DataFrame]

    def write(self, store: Store, directory: str) -> DataFrame:
        """Write the dataset under `directory` and validate its header. Return the dataset read back from the files."""
        write_csv(
            select_strict(self.rows(store), self.schema.fieldNames()),
            f"{directory}/{self.name}",
        )
        return self.read(store.spark, directory)

    def read(self, spark: SparkSession, directory: str) -> DataFrame:
        return read_csv(spark, f"{directory}/{self.name}", self.schema)


def _build_complaints(store: Store) -> DataFrame:
    complaints = store.read(COMPLAINTS)
    return (
        complaints
        if store.is_compact(COMPLAINTS)
        else first_complaint.for_rewrite(complaints)
    )


def _build_car_models(store: Store) -> DataFrame:
    is_published_model = matches_values(
        feed="complaints", endpoint="models"
    ) & year_at_least(FIRST_PUBLISHED_MODEL_YEAR)
    return (
        store.read(VEHICLE_CATALOG)
        .filter(is_published_model)
        .select(*VEHICLE_KEY)
        .distinct()
    )


def _make_sorted_dedup_dataset(table: Table, rule: DedupRule) -> Dataset:
    def build_rows(store: Store) -> DataFrame:
        return sort_by_keys(read_deduplicated(store, table, rule), rule.keys)

    return Dataset(table.name, table.schema, rule.keys, build_rows)


DATASETS = {
    dataset.name: dataset
    for dataset in (
        Dataset(
            "complaints",
            build_schema(
                *(field for field in COMPLAINTS.schema if field.name != "ingested_at")
            ),
            COMPLAINTS.key,
            _build_complaints,
        ),
        Dataset(
            "car_models",
            build_schema(*(VEHICLE_CATALOG.schema[name] for name in VEHICLE_KEY)),
            VEHICLE_KEY,
            _build_car_models,
        ),
        _make_sorted_dedup_dataset(RATINGS, latest_rating_by_model),
        _make_sorted_dedup_dataset(RECALLS, recall_per_component),
        Dataset(
            "investigations",
            INVESTIGATIONS.schema,
            (*VEHICLE_KEY, "action_number", "compname", "campno"),
            lambda store: store.read(INVESTIGATIONS),
        ),
    )
}


def export_dataset(store: Store, name: str) -> DataFrame:
    """Export a single dataset, superseding its previous export. Return the dataset read back from the files."""
    with store.versions(f"exports/{name}").create("export") as export_dir:
        return DATASETS[name].write(store, export_dir)


def publish_release(store: Store) -> dict[str, DataFrame]:
    """Publish all datasets to one directory, which supersedes the previous release only after all writes succeed.

    Returns the datasets read back from the files, keyed by name.
    """
    with store.versions(RELEASES).create("release") as release_dir:
        dfs = run_concurrently(
            store.spark,
            *(
                partial(dataset.write, store, release_dir)
                for dataset in DATASETS.values()
            ),
        )
    return dict(zip(DATASETS, dfs))


def read_release(store: Store) -> dict[str, DataFrame]:
    """Read the datasets of the latest complete release, keyed by name."""
    release_dir = store.versions(RELEASES).latest()
    dfs = run_concurrently(
        store.spark,
        *(
            partial(dataset.read, store.spark, release_dir)
            for dataset in DATASETS.values()
        ),
    )
    return dict(zip(DATASETS, dfs))


def describe_release(release: dict[str, DataFrame]) -> DataFrame:
    """Return one row per dataset and column with the column position, total row count and non-null count."""

    def profile_dataset(name: str, df: DataFrame) -> DataFrame:
        non_null_counts = array(*map(count, df.columns))
        counts = df.agg(count("*").alias("row_count"), non_null_counts.alias("filled"))
        return counts.select(
            "row_count", posexplode("filled").alias("index", "filled_count")
        ).select(
            lit(name).alias("dataset"),
            lit(df.columns)[col("index")].alias("column_name"),
            (col("index") + 1).alias("column_position"),
            "row_count",
            "filled_count",
        )

    return union_all(*(profile_dataset(name, df) for name, df in release.items()))
