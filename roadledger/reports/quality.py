"""Data quality reports: malformed values, column profiles, and data that deduplication or a reload would drop."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    struct,
    to_json,
    translate,
    when,
)

from roadledger.functions.dates import DATE_PATTERNS, parse_date_strict, year_as_int
from roadledger.functions.predicates import all_not_null
from roadledger.functions.text import ascii_lower, fingerprint, null_if_empty
from roadledger.operators.aggregates import count_by_key, with_group_totals
from roadledger.operators.sets import union_all
from roadledger.plans.investigations import read_investigations
from roadledger.schemas import (
    COMPLAINTS,
    INVESTIGATIONS,
    MALFORMED_VALUES,
    RATINGS,
    RECALLS,
    VEHICLE_KEY,
    VEHICLE_CATALOG,
    Table,
)
from roadledger.sources.field_names import DEFAULT_FIELD_NAMES, FieldNames
from roadledger.sources.store import Store

_TABLES_WITH_TYPED_TEXT = (COMPLAINTS, RECALLS, INVESTIGATIONS, VEHICLE_CATALOG)


def validate_declared_types(store: Store) -> DataFrame:
    """Count missing, malformed and valid values in each year or date column stored as a string.

    Also reports the first malformed value in sort order, and overwrites `malformed_values` with the invalid rows.
    """
    column_key = ["table_name", "column_name"]
    sources = [(table, store.read(table)) for table in _TABLES_WITH_TYPED_TEXT]
    malformed = store.replace(
        MALFORMED_VALUES,
        union_all(*(_find_malformed_values(*source) for source in sources)),
    )
    malformed_summary = malformed.groupBy(*column_key).agg(
        F.count("*").alias("faults"), F.min("value").alias("first_malformed")
    )
    malformed_count = coalesce("faults", lit(0))
    return (
        union_all(*(_count_populated_values(*source) for source in sources))
        .join(malformed_summary, column_key, "left")
        .select(
            *column_key,
            (col("row_count") - col("filled")).alias("missing_count"),
            malformed_count.alias("malformed_count"),
            (col("filled") - malformed_count).alias("valid_count"),
            "first_malformed",
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each string column's null count, maximum length and inferred type: `empty`, `integer` or `text`."""
    row_values = array(*(col(f"`{name}`") for name in df.columns)).cast("array<string>")
    all_integers = bool_and(col("cell").rlike(r"\A-?[0-9]{1,18}\z"))
    inferred_type = (
        when(all_integers.isNull(), "empty")
        .when(all_integers, "integer")
        .otherwise("text")
    )
    return (
        df.select(posexplode(row_values).alias("column_position", "cell"))
        .groupBy("column_position")
        .agg(
            F.count("*").alias("row_count"),
            count_if(isnull("cell")).alias("null_count"),
            F.max(length("cell")).alias("max_length"),
            inferred_type.alias("inferred_type"),
        )
    )


def complaint_conflicts(store: Store) -> DataFrame:
    """Return complaints stored under multiple vehicles or in multiple versions. Deduplication keeps only one copy."""
    content_columns = [
        name
        for name in COMPLAINTS.columns
        if name not in ("odi_number", *VEHICLE_KEY, "ingested_at")
    ]
    complaints = store.read(COMPLAINTS).withColumn(
        "version", fingerprint(*content_columns)
    )
    counts = complaints.groupBy("odi_number").agg(
        F.count("*").alias("copies"),
        count_distinct(struct(*VEHICLE_KEY)).alias("vehicle_count"),
        count_distinct("make").alias("make_count"),
        count_distinct("version").alias("version_count"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
    )
    return counts.filter(greatest("vehicle_count", "version_count") > 1)


def recall_conflicts(store: Store) -> DataFrame:
    """Return the campaign and vehicle keys that lose components or action numbers when deduplicated.

    Deduplication prefers rows with a null action number, so a key with such a row loses all its investigation links.
    """
    retained_action_count = bool_and(all_not_null("action_number")).cast("long")
    loss_counts = {
        "lost_components": count_distinct(struct("component")) - 1,
        "lost_action_numbers": count_distinct("action_number") - retained_action_count,
    }
    grouped = store.read(RECALLS).groupBy(*RECALLS.key)
    counts = grouped.agg(
        F.count("*").alias("copies"),
        *(count.alias(name) for name, count in loss_counts.items()),
    )
    return counts.filter(greatest(*loss_counts) > 0)


def make_spellings(store: Store) -> DataFrame:
    """Find candidate make aliases: spellings that differ from the most frequent one only in case, spaces or hyphens."""
    makes = union_all(
        *(
            store.read(table).select("make")
            for table in (COMPLAINTS, RATINGS, RECALLS, INVESTIGATIONS)
        )
    )
    spellings = count_by_key(makes.filter(all_not_null("make")), ["make"], "row_count")
    spellings = spellings.withColumn(
        "letters", translate(ascii_lower("make"), " -", "")
    )
    canonical_make = F.min(struct(-col("row_count"), "make"))["make"].alias(
        "usual_make"
    )
    grouped = with_group_totals(
        spellings,
        ["letters"],
        canonical_make,
        F.max("row_count").alias("usual_row_count"),
    )
    return grouped.filter(col("make") != col("usual_make")).drop("letters")


def investigation_changes(
    store: Store, file_drops: DataFrame, field_names: FieldNames = DEFAULT_FIELD_NAMES
) -> DataFrame:
    """Diff `file_drops` against stored investigations, reporting `new`, `gone`, `closed` or `revised` with row counts."""

    def fingerprint_rows(df: DataFrame, is_new: bool) -> DataFrame:
        return df.filter(all_not_null("action_number")).select(
            "action_number",
            fingerprint(*INVESTIGATIONS.columns).alias("row"),
            isnotnull("cdate").alias("closed"),
            lit(is_new).alias("is_new"),
        )

    combined = union_all(
        fingerprint_rows(store.read(INVESTIGATIONS), False),
        fingerprint_rows(read_investigations(file_drops, field_names), True),
    )
    row_diff = combined.groupBy("action_number", "row", "closed").agg(
        bool_or(~col("is_new")).alias("old"), bool_or("is_new").alias("new")
    )
    in_old = col("old")
    in_new = col("new")
    is_closed = col("closed")
    change_kind = (
        when(~bool_or(in_old), "new")
        .when(~bool_or(in_new), "gone")
        .when(~bool_or(in_old & is_closed) & bool_or(in_new & is_closed), "closed")
        .otherwise("revised")
    )
    changes = row_diff.groupBy("action_number").agg(
        change_kind.alias("change_kind"),
        count_if(~in_old).alias("added_rows"),
        count_if(~in_new).alias("removed_rows"),
        count_if(in_old & in_new).alias("kept_rows"),
    )
    return changes.filter(greatest("added_rows", "removed_rows") > 0)


def _typed_text_columns(table: Table) -> list[str]:
    return [
        name for name in table.columns if name == "model_year" or name in DATE_PATTERNS
    ]


def _find_malformed_values(table: Table, df: DataFrame) -> DataFrame:
    def validate_column(name: str) -> Column:
        parsed = parse_date_strict(name) if name in DATE_PATTERNS else year_as_int(name)
        return struct(
            lit(name).alias("column_name"),
            when(parsed.isNull(), null_if_empty(name)).alias("value"),
        )

    malformed = df.select(
        "*", inline(array(*map(validate_column, _typed_text_columns(table))))
    ).filter(all_not_null("value"))
    row_json = to_json(struct(*table.columns))
    return malformed.select(
        lit(table.name).alias("table_name"),
        "column_name",
        "value",
        row_json.alias("row_json"),
    )


def _count_populated_values(table: Table, df: DataFrame) -> DataFrame:
    columns = _typed_text_columns(table)
    counts = df.agg(
        F.count("*").alias("row_count"),
        *(F.count(null_if_empty(name)).alias(name) for name in columns),
    )
    return counts.unpivot("row_count", columns, "column_name", "filled").withColumn(
        "table_name", lit(table.name)
    )


def value_counts(df: DataFrame) -> DataFrame:
    """Count rows per distinct value of each column, including null. Values are output in the matching `<type>_value` column."""

    def build_value_struct(position: int, name: str, dtype: str) -> Column:
        typed_values = (
            (
                df[f"`{name}`"] if dtype == output_type else lit(None).cast(output_type)
            ).alias(f"{output_type}_value")
            for output_type in ("bigint", "double", "boolean", "string")
        )
        return struct(
            lit(position).alias("column_position"),
            lit(dtype).alias("column_type"),
            *typed_values,
        )

    unpivoted = df.select(
        inline(
            array(
                *(
                    build_value_struct(position, *column)
                    for position, column in enumerate(df.dtypes)
                )
            )
        )
    )
    return unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("row_count"))
