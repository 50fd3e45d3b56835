"""Document quality filtering with thresholds learned from the corpus, per language and source.

Typical word length varies by language and symbol frequency by source, so no global threshold fits. A document fails
a rule if its signal lies far outside its group's quartiles, computed in one aggregation using mergeable sketches.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    greatest,
    lit,
    map_from_entries,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
)

from roadledger.llm.batches import map_texts
from roadledger.llm.documents import document_key, apply_preserving_columns
from roadledger.llm.quality.sketches import (
    build_sketches,
    merge_sketches,
    estimate_quantiles,
)
from roadledger.operators.hot_keys import salted_lookup
from roadledger.operators.joins import null_safe_join
from roadledger.scratch import materialize

GROUP_COLUMNS = ("lang", "source")
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_bare_symbols",
)
SYMBOLS = b"#*$%&|<>"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

IQR_MULTIPLIER = 3.0
MIN_GROUP_SIZE = 50


@dataclass(frozen=True)
class Rule:
    """A quality rule on the ratio of two counts. `min_spread` is a floor on the IQR for near-constant groups."""

    name: str
    numerator: str
    denominator: str
    min_spread: float
    two_sided: bool = False

    def signal(self) -> Column:
        return try_divide(self.numerator, self.denominator)


RULES = (
    Rule("word_length", "word_chars", "n_words", min_spread=0.4, two_sided=True),
    Rule("symbols", "n_symbols", "word_chars", min_spread=0.01),
    Rule("bare_symbols", "n_bare_symbols", "n_words", min_spread=0.02),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", min_spread=0.12),
    Rule("repeated_words", "n_repeat_words", "n_words", min_spread=0.1),
)


def drop_low_quality(
    documents: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all columns. Duplicate rows are kept or dropped together."""

    def drop_rejected(packed: DataFrame) -> DataFrame:
        with_groups = packed.withColumns(
            {name: col("details")[name].cast("string") for name in GROUP_COLUMNS}
        )
        keyed = with_groups.withColumn(
            "row", struct(document_key().alias("document"), *GROUP_COLUMNS)
        )
        rejected = evaluate_quality(
            keyed, iqr_multiplier, min_group_size, keep=["doc_id", "row"]
        ).filter(~col("kept"))
        return keyed.join(rejected.select("row").distinct(), "row", "left_anti")

    return apply_preserving_columns(documents, drop_rejected)


def evaluate_quality(
    documents: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute quality metrics, learn thresholds from all documents, and apply them. See each step for details."""
    metrics = materialize(measure_quality(documents, keep), "quality-counts")
    thresholds = materialize(
        learn_thresholds(sketch_signals(metrics), iqr_multiplier, min_group_size),
        "quality-thresholds",
    )
    return apply_thresholds(metrics, thresholds)


def measure_quality(
    documents: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `lang`, `source`, `COUNT_COLUMNS` and a `base_failed` flag for short or repetitive text.

    Words are split on ASCII whitespace and blank lines are ignored. `n_dup_lines` counts lines that duplicate
    an earlier one, `n_repeat_words` counts words in any trigram that occurs more than once, and
    `n_bare_symbols` counts words made up only of `SYMBOLS`. Null text gets counts of 0 and fails.
    """

    def compute_counts(texts: pa.Array) -> tuple:
        return tuple(zip(*map(_compute_text_counts, texts.to_pylist())))

    counts_schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    with_groups = documents.withColumns(
        {name: col(name).cast("string") for name in GROUP_COLUMNS}
    )
    counts = map_texts(
        with_groups,
        compute_counts,
        counts_schema,
        list(dict.fromkeys([*keep, *GROUP_COLUMNS])),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return counts.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def sketch_signals(metrics: DataFrame) -> DataFrame:
    """Build a quantile sketch per language, source and `rule` from the documents that passed the base check."""
    signals = create_map(
        *(part for rule in RULES for part in (lit(rule.name), rule.signal()))
    )
    values = metrics.filter(~col("base_failed")).select(
        *GROUP_COLUMNS, explode(signals).alias("rule", "value")
    )
    return build_sketches(values, [*GROUP_COLUMNS, "rule"], "value")


def learn_thresholds(
    sketches: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute each rule's `limits` per language and source, `iqr_multiplier` IQRs beyond the quartiles.

    `sketches` may be a union of several runs. Groups with fewer than `min_group_size` documents fall back to the merged
    sketches for their language, then for the whole corpus. A null language or source is treated as a regular group.
    """
    group_stats = None
    for name, keys in {
        "own": [*GROUP_COLUMNS, "rule"],
        "language": ["lang", "rule"],
        "corpus": ["rule"],
    }.items():
        quartiles = estimate_quantiles(
            merge_sketches(sketches, keys), keys, {"lower": 0.25, "upper": 0.75}
        )
        level_stats = quartiles.select(
            *keys, struct("count", "lower", "upper").alias(name)
        )
        group_stats = (
            level_stats
            if group_stats is None
            else null_safe_join(group_stats, level_stats, keys)
        )

    baseline = coalesce(
        *(
            when(col(name)["count"] >= min_group_size, col(name))
            for name in ("own", "language")
        ),
        "corpus",
    )
    min_spread = create_map(
        *(lit(part) for rule in RULES for part in (rule.name, rule.min_spread))
    )[col("rule")]
    margin = iqr_multiplier * greatest(
        baseline["upper"] - baseline["lower"], min_spread
    )
    limits = struct(
        (baseline["lower"] - margin).alias("low"),
        (baseline["upper"] + margin).alias("high"),
    )
    return group_stats.groupBy(*GROUP_COLUMNS).agg(
        map_from_entries(collect_list(struct("rule", limits))).alias("limits")
    )


def apply_thresholds(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the `kept` flag and the names of the `broken_rules`. Groups without thresholds get only the base check.

    The join is salted because there may be too many sources to broadcast, and documents may be skewed towards one.
    """
    # A struct join key makes the join null-safe for language and source.
    group_key = struct(*GROUP_COLUMNS).alias("_group")
    salt_columns = [
        name for name in ("doc_id", *COUNT_COLUMNS) if name in metrics.columns
    ]
    group_limits = thresholds.select(group_key, col("limits").alias("_limits"))
    with_limits = salted_lookup(
        metrics.withColumn("_group", group_key),
        group_limits,
        ["_group"],
        salt_columns,
        "left",
    )
    violations = []
    for rule in RULES:
        limits = try_element_at("_limits", lit(rule.name))
        is_outlier = (rule.signal() > limits["high"]) | (
            lit(rule.two_sided) & (rule.signal() < limits["low"])
        )
        violations.append(when(is_outlier, rule.name))
    evaluated = with_limits.withColumn(
        "broken_rules", array_compact(array(*violations))
    ).drop("_group", "_limits")
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("broken_rules") == 0)
    )


def _compute_text_counts(text: str) -> tuple[int, ...]:
    data = text.encode()
    words = data.split()
    n_spaces = len(data) - sum(map(len, words))
    lines = [line for line in data.split(b"\n") if line.strip()]
    without_symbols = data.translate(None, SYMBOLS)
    n_symbols = len(data) - len(without_symbols)
    n_bare_symbols = len(words) - len(without_symbols.split()) if n_symbols else 0
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len(text) - n_spaces,
        n_symbols,
        n_dup_lines,
        _count_repeated_words(words),
        len(lines),
        n_bare_symbols,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    if len(trigram_counts) == len(words) - 2:
        return 0
    n_repeated = end = 0
    for start, trigram in enumerate(zip(words, words[1:], words[2:])):
        if trigram_counts[trigram] > 1:
            n_repeated += start + 3 - max(start, end)
            end = start + 3
    return n_repeated
