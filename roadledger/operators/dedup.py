"""Deterministic deduplication by key, independent of row order and partitioning."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    broadcast,
    call_function,
    col,
    desc_nulls_first,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from roadledger.operators.aggregates import count_by_key
from roadledger.schemas import COMPLAINTS, RATINGS, RECALLS, VEHICLE_KEY

# Maximum size of the duplicate-key Bloom filter in 64-bit words, so it can be broadcast regardless of table size.
MARK_WORDS = 2**19


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Drop exact duplicate rows, treating nulls as equal."""
    return rows.distinct()


def distinct_on(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = ()
) -> DataFrame:
    """Keep the first row per key by `order_by`, breaking ties on the non-key columns (ascending, nulls last).

    Spark applies the window group limit before and after the shuffle, so a hot key shuffles one row per task.
    """
    tiebreakers = [asc_nulls_last(name) for name in rows.columns if name not in keys]
    if not tiebreakers:
        return distinct_rows(rows)
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*order_by, *tiebreakers)
    )
    return (
        rows.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
    )


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into those with guaranteed unique keys and possible duplicates, shuffling only the keys.

    Each duplicate key sets three bits in a Bloom filter. False positives are returned with the possible duplicates.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 18), lit(MARK_WORDS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    duplicate_keys = count_by_key(rows, keys, "_copies").filter(col("_copies") > 1)
    bloom_filter = duplicate_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_marks")
    )
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    is_candidate = col("_marks").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(~is_candidate).select(*rows.columns), joined.filter(
        is_candidate
    ).select(*rows.columns)


@dataclass(frozen=True)
class DedupRule:
    """A callable deduplication rule that keeps the first row per key, sorted on column `by` in `direction`."""

    keys: tuple[str, ...]
    by: str
    direction: Callable[[str], Column]
    few_repeats: bool = False

    def __call__(self, rows: DataFrame) -> DataFrame:
        return distinct_on(rows, self.keys, [self.direction(self.by)])

    def for_rewrite(self, rows: DataFrame) -> DataFrame:
        """Deduplicate a stored table. With `few_repeats`, rows whose key is known to be unique skip the shuffle."""
        if not self.few_repeats:
            return self(rows)
        unique_rows, candidates = split_duplicate_candidates(rows, self.keys)
        return unique_rows.unionByName(self(candidates))

    def with_copies(self, rows: DataFrame) -> DataFrame:
        """Deduplicate and add a `copies` column with the input row count for each key."""
        # A struct key makes the join null-safe and lets it reuse the partitioning of both sides.
        keyed = rows.withColumn("_key", struct(*self.keys))
        deduplicated = distinct_on(keyed, ["_key"], [self.direction(self.by)])
        return deduplicated.join(count_by_key(keyed, ["_key"], "copies"), "_key").drop(
            "_key"
        )


# Keep the earliest ingested version of a complaint, including the vehicle it was first returned for.
first_complaint = DedupRule(
    COMPLAINTS.key, "ingested_at", asc_nulls_last, few_repeats=True
)

latest_rating = DedupRule(RATINGS.key, "rating_updated_on", desc_nulls_first)
latest_rating_by_model = DedupRule(
    (*VEHICLE_KEY, "vehicle_id"), "rating_updated_on", desc_nulls_first
)

# The store prefers a null action number, then the highest. The published dataset uses the reverse order.
recall_per_campaign = DedupRule(RECALLS.key, "action_number", desc_nulls_first)
recall_per_component = DedupRule(
    ("campaign_number", "report_received_date", "component", *VEHICLE_KEY),
    "action_number",
    asc_nulls_last,
)
