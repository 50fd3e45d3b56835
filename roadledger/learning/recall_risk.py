"""Predict which vehicles are likely to be recalled next."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, log1p, when

from roadledger.functions.dates import parse_date_strict, year_as_int
from roadledger.functions.predicates import all_not_null, matches_values
from roadledger.learning.models import load_model, save_model
from roadledger.operators.sets import union_all
from roadledger.plans.feeds import read_deduplicated_complaints
from roadledger.schemas import RECALLS, VEHICLE_KEY
from roadledger.scratch import materialize
from roadledger.sources.store import Store

_COUNT_COLUMNS = (
    "complaint_count",
    "recent_complaints",
    "crashes",
    "fires",
    "recalls",
    "recent_recalls",
)
_TYPICAL_AGE, _OLDEST_AGE = 3, 30


def learn_recall_risk(store: Store, year: int) -> DataFrame:
    """Return the `risk_score` and actual recall outcome in `year` for each vehicle with an earlier complaint.

    The model is trained on the previous year's recalls, using features from before that year. Data from `year`
    onward never leaks into a score. If there is no training data, every score is 0.5.
    """
    snapshots = materialize(
        _build_yearly_snapshots(store, [year - 1, year]), "outlooks"
    )
    features = _build_features()
    train_df, scoring_df = (
        snapshots.filter(matches_values(outlook=y)).withColumns(features)
        for y in (year - 1, year)
    )
    score = lit(0.5)
    if not train_df.isEmpty():
        stages = [
            VectorAssembler(inputCols=list(features), outputCol="features"),
            LogisticRegression(regParam=0.01),
        ]
        labeled_df = train_df.withColumn("label", col("recalled").cast("int"))
        save_model(store, "recall_risk", Pipeline(stages=stages).fit(labeled_df))
        scoring_df = load_model(store, "recall_risk").transform(scoring_df)
        # Round to six decimals, since further digits depend on the nondeterministic order of gradient aggregation.
        score = vector_to_array("probability")[1].cast("decimal(7,6)").cast("double")
    outcome = col("recalled").alias(f"recalled_{year}")
    return scoring_df.select(
        *VEHICLE_KEY, "complaint_count", outcome, score.alias("risk_score")
    )


def _build_yearly_snapshots(store: Store, years: list[int]) -> DataFrame:
    """Return event counts as of the start of each `outlook` year, and that year's `recalled` label, per vehicle."""
    complaints = read_deduplicated_complaints(
        store, *VEHICLE_KEY, "date_complaint_filed", "crash", "fire"
    )
    recalls = store.read(RECALLS).select(
        *RECALLS.key,
        F.year(parse_date_strict("report_received_date")).alias("reported"),
    )
    events = union_all(
        complaints.withColumn(
            "filed", F.year(parse_date_strict("date_complaint_filed"))
        ),
        recalls.distinct(),
    )
    filed_year = col("filed")
    reported_year = col("reported")
    snapshot_year = col("outlook")
    return (
        events.filter(all_not_null(*VEHICLE_KEY))
        .withColumn("outlook", explode(lit(years)))
        .groupBy(*VEHICLE_KEY, "outlook")
        .agg(
            count_if(filed_year < snapshot_year).alias("complaint_count"),
            count_if(filed_year == snapshot_year - 1).alias("recent_complaints"),
            count_if((filed_year < snapshot_year) & col("crash")).alias("crashes"),
            count_if((filed_year < snapshot_year) & col("fire")).alias("fires"),
            count_if(reported_year < snapshot_year).alias("recalls"),
            count_if(reported_year == snapshot_year - 1).alias("recent_recalls"),
            (count_if(reported_year == snapshot_year) > 0).alias("recalled"),
        )
        .filter(col("complaint_count") > 0)
    )


def _build_features() -> dict[str, Column]:
    age = col("outlook") - year_as_int()
    age = when(age.between(-2, _OLDEST_AGE), age).otherwise(_TYPICAL_AGE)
    return {f"log_{name}": log1p(name) for name in _COUNT_COLUMNS} | {
        "age": age,
        "age_squared": age * age,
    }
