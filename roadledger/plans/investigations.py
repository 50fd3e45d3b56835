"""Load defect investigations from file drops, each a ZIP archive with its own data dictionary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from roadledger.concurrency import run_concurrently
from roadledger.functions.predicates import matches_values
from roadledger.operators.joins import null_safe_join
from roadledger.operators.sets import union_all
from roadledger.schemas import INVESTIGATIONS, REJECTED_INVESTIGATIONS
from roadledger.scratch import materialize
from roadledger.sources.archives import read_files, read_zip_records
from roadledger.sources.delimited import null_if_missing
from roadledger.sources.dictionary import field_names
from roadledger.sources.field_names import DEFAULT_FIELD_NAMES, FieldNames
from roadledger.sources.store import Store

# The data file inside each archive, and the data dictionary downloaded alongside it.
ARCHIVE_MEMBER_NAME = "FLAT_INV.txt"
DATA_DICTIONARY_FILENAME = "INV.txt"

_COLUMN_COUNT = len(INVESTIGATIONS.columns)


class NoUsableDropError(RuntimeError):
    """Raised when none of the day's drops can be loaded, so loading would empty the table."""


def read_drops(spark: SparkSession, directory: str) -> DataFrame:
    """Read `*.zip` files as `investigation_drops` rows, joining each to the data dictionary in its directory."""
    dictionaries = read_files(spark, directory, DATA_DICTIONARY_FILENAME).select(
        "folder", col("content").cast("string").alias("sheet")
    )
    return null_safe_join(
        read_files(spark, directory, "*.zip"), dictionaries, ["folder"], "left"
    ).select(
        xxhash64("path").alias("drop_id"),
        col("path").alias("file_name"),
        col("content").alias("zip_bytes"),
        col("sheet").alias("dictionary_text"),
    )


def load_investigations(
    store: Store,
    drops: DataFrame,
    field_mapping: FieldNames = DEFAULT_FIELD_NAMES,
    require_usable_drop: bool = False,
) -> DataFrame:
    """Overwrite the investigations table with the drops' valid records, and quarantine rejected records and drops.

    Returns the loaded rows with their `drop_id`. If `require_usable_drop` is set and every drop is rejected,
    raises `NoUsableDropError` and leaves the investigations table unchanged.
    """
    blocks = _open(drops, field_mapping)
    records = materialize(_parse_records(blocks, field_mapping), "unzipped")
    if require_usable_drop and blocks.filter(matches_values(verdict="ok")).isEmpty():
        store.replace(REJECTED_INVESTIGATIONS, _get_rejected_records(records))
        raise NoUsableDropError(
            f"no investigation drop can be loaded; {REJECTED_INVESTIGATIONS.name} says why"
        )
    _, loaded = run_concurrently(
        store.spark,
        lambda: store.replace(REJECTED_INVESTIGATIONS, _get_rejected_records(records)),
        lambda: store.replace(INVESTIGATIONS, _get_valid_records(records)),
    )
    return loaded


def read_investigations(
    drops: DataFrame, field_mapping: FieldNames = DEFAULT_FIELD_NAMES
) -> DataFrame:
    """Return the rows that `load_investigations` would load, without writing anything."""
    return _get_valid_records(
        _parse_records(_open(drops, field_mapping), field_mapping)
    )


def audit_archives(
    drops: DataFrame, field_mapping: FieldNames = DEFAULT_FIELD_NAMES
) -> DataFrame:
    """Return one row per drop with its validation status and counts of records with too few or too many fields."""
    field_counts = transform("records", lambda cells: size(cells))
    arrays_by_metric = {
        "record_count": col("records"),
        "short_count": F.filter(
            field_counts, lambda field_count: field_count < _COLUMN_COUNT
        ),
        "long_count": F.filter(
            field_counts, lambda field_count: field_count > _COLUMN_COUNT
        ),
    }
    return (
        _open(drops, field_mapping)
        .groupBy(
            "drop_id", "verdict", size("names").alias("field_count"), "member_count"
        )
        .agg(
            *(
                F.sum(array_size(array_col)).alias(name)
                for name, array_col in arrays_by_metric.items()
            )
        )
    )


def _open(drops: DataFrame, field_mapping: FieldNames) -> DataFrame:
    """Unzip drops into blocks of records, each with its drop's field `names` and validation status (`verdict`)."""
    archives = drops.select(
        "drop_id", field_names("dictionary_text").alias("names"), "zip_bytes"
    )
    blocks = read_zip_records(archives, "drop_id", ARCHIVE_MEMBER_NAME)
    validation_status = (
        when(isnull("member_count"), "bad_archive")
        .when(isnull("records"), "no_member")
        .when(
            sort_array("names") != lit(sorted(field_mapping.investigations.values())),
            "bad_dictionary",
        )
        .otherwise("ok")
    )
    return blocks.withColumn("verdict", validation_status)


def _parse_records(blocks: DataFrame, field_mapping: FieldNames) -> DataFrame:
    """Return one row per record for valid drops and one per block for invalid drops. Rejected rows have a `reason`.

    Field positions come from each drop's data dictionary. Fields missing from a short record are null.
    """
    is_valid_drop = matches_values(verdict="ok")
    field_indices = array(
        *(
            array_position("names", field).cast("int") - 1
            for field in field_mapping.investigations.values()
        )
    )
    records_or_placeholder = when(is_valid_drop, col("records")).otherwise(
        array(lit(None))
    )
    records = blocks.withColumn("places", field_indices).withColumn(
        "cells", explode(records_or_placeholder)
    )
    record_error = coalesce(
        "fault", when(size("cells") > _COLUMN_COUNT, "too_many_cells")
    )
    values = (
        null_if_missing(get("cells", col("places")[index]))
        for index in range(_COLUMN_COUNT)
    )
    return records.select(
        "drop_id",
        when(~is_valid_drop, col("verdict")).otherwise(record_error).alias("reason"),
        when(record_error.isNotNull(), col("cells")).alias("cells"),
        *(
            value.alias(name)
            for name, value in zip(field_mapping.investigations, values)
        ),
    )


def _get_valid_records(records: DataFrame) -> DataFrame:
    return records.filter(isnull("reason")).drop("reason", "cells")


def _get_rejected_records(records: DataFrame) -> DataFrame:
    """Return every rejected record, plus one row per rejected drop."""
    rejected = records.filter(isnotnull("reason")).select(
        *REJECTED_INVESTIGATIONS.columns
    )
    return union_all(
        rejected.filter(isnotnull("cells")), rejected.filter(isnull("cells")).distinct()
    )
