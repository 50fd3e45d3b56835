"""Change detection between table revisions, between releases, and between stored rows and the latest API responses."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    greatest,
    isnull,
    lit,
    posexplode,
    try_subtract,
    unix_micros,
    when,
)

from roadledger.concurrency import run_concurrently
from roadledger.functions.predicates import all_not_null
from roadledger.functions.text import fingerprint
from roadledger.operators.columns import conform_to_schema
from roadledger.operators.dedup import distinct_on
from roadledger.operators.joins import null_safe_join
from roadledger.operators.sets import union_all
from roadledger.plans.feeds import read_deduplicated_complaints
from roadledger.plans.publish import DATASETS, Dataset
from roadledger.schemas import COMPLAINTS, RELEASE_CHANGES, VEHICLE_KEY, Table
from roadledger.scratch import materialize
from roadledger.sources.field_names import DEFAULT_FIELD_NAMES, FieldNames
from roadledger.sources.records import open_complaints, filter_record_responses
from roadledger.sources.store import Store

# Map the investigation key columns to their names in the change log.
_LOG_COLUMN_RENAMES = {"compname": "component", "campno": "campaign_number"}

_REVISABLE_COLUMNS = COMPLAINTS.columns[
    COMPLAINTS.columns.index("manufacturer") : COMPLAINTS.columns.index("summary") + 1
]


def table_changes(
    store: Store, tables: Sequence[Table], revisions: Mapping[str, int]
) -> DataFrame:
    """Count current rows and rows added or removed since a revision, per table and make.

    Rows are compared on all columns, and duplicates are counted. Data files are immutable, so rows unaffected by any
    write need no hashing and are counted in the same pass.
    """

    def fingerprint_rows(table: Table) -> DataFrame:
        old_df, written_df = store.changed_since(
            table, revisions[table.name], only_superseded=False
        )
        combined_df = _union_old_and_new(
            old_df,
            written_df.withColumn("superseded", lit(False)),
            ["make", "superseded"],
        )
        row_hash = when(col("is_new") | col("superseded"), fingerprint("values"))
        return combined_df.select(
            lit(table.name).alias("table_name"), "make", "is_new", row_hash.alias("row")
        )

    hash_counts_df = (
        union_all(*map(fingerprint_rows, tables))
        .groupBy("table_name", "make", "row")
        .agg(*_row_counts_per_side())
    )
    current_count = when(isnull("row"), col("old_rows")).otherwise(col("new_rows"))
    count_delta = current_count - col("old_rows")
    return hash_counts_df.groupBy("table_name", "make").agg(
        F.sum(current_count).alias("row_count"),
        F.sum(greatest(count_delta, lit(0))).alias("added_count"),
        F.sum(greatest(-count_delta, lit(0))).alias("removed_count"),
    )


def release_changes(store: Store, old_dir: str, new_dir: str) -> DataFrame:
    """Diff two releases by key using only their CSV files, then store and return the change log.

    Each differing key is marked `added`, `removed` or `changed`. For changed keys, `changed_columns` lists the columns
    whose sets of values differ.
    """

    def diff_dataset(dataset: Dataset) -> DataFrame:
        old_df, new_df = (
            dataset.read(store.spark, release_dir) for release_dir in (old_dir, new_dir)
        )
        diff_df = (
            _diff_by_key(old_df, new_df, dataset.key)
            .withColumnsRenamed(_LOG_COLUMN_RENAMES)
            .withColumn("dataset", lit(dataset.name))
        )
        return conform_to_schema(diff_df, RELEASE_CHANGES.schema).withColumn(
            "model_year", col("model_year").cast("string")
        )

    diff_dfs = run_concurrently(
        store.spark, *(partial(diff_dataset, dataset) for dataset in DATASETS.values())
    )
    return store.replace(RELEASE_CHANGES, union_all(*diff_dfs))


def complaint_revisions(
    store: Store,
    response_dfs: Sequence[DataFrame],
    field_names: FieldNames = DEFAULT_FIELD_NAMES,
) -> DataFrame:
    """Find stored complaints that are `revised` or `unlisted` in the latest valid response for their vehicle.

    The store keeps the first ingested version of a complaint, so it misses the injury and death updates reported here.
    `response_dfs` must be ordered oldest first. Complaints whose vehicle has no valid response are skipped.
    """
    latest_df = materialize(
        _get_latest_responses(response_dfs, field_names), "latest-answers"
    )
    exploded_df = latest_df.select(
        *VEHICLE_KEY, posexplode("complaints").alias("place", "current")
    )
    current_df = exploded_df.select(
        *VEHICLE_KEY, "current.odi_number", "place", "current"
    ).filter(all_not_null("odi_number"))
    join_keys = [*VEHICLE_KEY, "odi_number"]
    stored_df = null_safe_join(
        read_deduplicated_complaints(store, *join_keys, *_REVISABLE_COLUMNS),
        latest_df.select(*VEHICLE_KEY, "checked_at"),
        VEHICLE_KEY,
    )
    joined_df = stored_df.join(
        distinct_on(current_df, join_keys, [asc("place")]), join_keys, "left"
    )

    current = col("current")
    changed_columns = concat_ws(
        ",",
        *(
            when(~col(name).eqNullSafe(current[name]), name)
            for name in _REVISABLE_COLUMNS
        ),
    )
    return joined_df.filter(current.isNull() | (changed_columns != "")).select(
        "odi_number",
        *VEHICLE_KEY,
        when(current.isNull(), "unlisted").otherwise("revised").alias("verdict"),
        "checked_at",
        when(current.isNotNull(), changed_columns).alias("changed_columns"),
        try_subtract(current["number_of_injuries"], "number_of_injuries").alias(
            "injuries_change"
        ),
        try_subtract(current["number_of_deaths"], "number_of_deaths").alias(
            "deaths_change"
        ),
    )


def _get_latest_responses(
    response_dfs: Sequence[DataFrame], field_names: FieldNames
) -> DataFrame:
    combined_df = union_all(
        *(
            df.withColumn("recording", lit(index))
            for index, df in enumerate(response_dfs)
        )
    )
    parsed_df = open_complaints(
        filter_record_responses(combined_df, "complaints").filter(
            all_not_null(*VEHICLE_KEY)
        ),
        field_names,
    )
    valid_df = parsed_df.filter(all_not_null("record_count")).withColumnRenamed(
        "fetched_at", "checked_at"
    )
    sort_columns = ["recording", "checked_at", "response_id"]
    return distinct_on(
        valid_df.select(
            *VEHICLE_KEY, *sort_columns, col("records.values").alias("complaints")
        ),
        VEHICLE_KEY,
        [*map(desc, sort_columns)],
    )


def _diff_by_key(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find differing keys by row hash. Rescan the rows to identify changed columns only if some key is `changed`."""
    combined_df = _union_old_and_new(old_df, new_df, keys)
    hash_counts_df = combined_df.groupBy(*keys, fingerprint("values")).agg(
        *_row_counts_per_side()
    )
    differs = bool_or(col("old_rows") != col("new_rows")).alias("differs")
    key_counts_df = hash_counts_df.groupBy(*keys).agg(
        differs, *(F.sum(name).alias(name) for name in ("old_rows", "new_rows"))
    )
    change_kind = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    is_changed = col("change_kind") == "changed"
    observation = Observation()
    diff_df = key_counts_df.filter("differs").withColumn("change_kind", change_kind)
    change_log_df = materialize(
        diff_df.observe(observation, count_if(is_changed).alias("changed")),
        "changed-keys",
    )
    if not observation.get["changed"]:
        return change_log_df

    changed_rows_df = null_safe_join(
        combined_df, change_log_df.filter(is_changed), keys, "left_semi"
    )
    exploded_df = changed_rows_df.select(
        *keys, "is_new", posexplode("values").alias("place", "value")
    )
    value_diff_df = exploded_df.groupBy(*keys, "place", "value").agg(
        (F.min("is_new") == F.max("is_new")).alias("one_sided")
    )
    value_columns = [name for name in old_df.columns if name not in keys]
    changed_name_exprs = (
        when(bool_or(col("one_sided") & (col("place") == index)), name)
        for index, name in enumerate(value_columns)
    )
    column_diff_df = value_diff_df.groupBy(*keys).agg(
        concat_ws(",", *changed_name_exprs).alias("changed_columns")
    )
    changed_columns = when(is_changed, coalesce("changed_columns", lit("")))
    return null_safe_join(change_log_df, column_diff_df, keys, "left").withColumn(
        "changed_columns", changed_columns
    )


def _union_old_and_new(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union both DataFrames, returning the key columns, an `is_new` flag and a `values` array of the other columns.

    Values are cast to strings that are equal only if the original values are equal.
    """

    def to_comparable_string(name: str, data_type: str) -> Column:
        normalized_by_type = {"timestamp": unix_micros(name), "double": col(name) + 0.0}
        return normalized_by_type.get(data_type, col(name)).cast("string")

    values = array(
        *(
            to_comparable_string(name, data_type)
            for name, data_type in old_df.dtypes
            if name not in keys
        )
    ).cast("array<string>")
    combined_df = union_all(
        old_df.withColumn("is_new", lit(False)), new_df.withColumn("is_new", lit(True))
    )
    return combined_df.select(*keys, "is_new", values.alias("values"))


def _row_counts_per_side() -> list[Column]:
    return [
        count_if(~col("is_new")).alias("old_rows"),
        count_if("is_new").alias("new_rows"),
    ]
