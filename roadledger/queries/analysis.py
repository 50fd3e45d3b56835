"""Reports on vehicles, manufacturers and defects."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.queries.defaults import RUN, working_store
from roadledger.reports import complaints, defects, parents, vehicles


def complaint_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vehicles, tires and child seats referenced by each complaint."""
    return complaints.complaint_products(working_store(spark, data_dir))


def complaint_harm_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate complaints, crashes, fires, injuries and deaths by vehicle, with subtotals."""
    return complaints.complaint_harm_totals(working_store(spark, data_dir))


def top_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three components by complaint count for each make and model."""
    return complaints.top_components(working_store(spark, data_dir))


def priority_make_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the priority make's monthly complaints per component with those of all other makes."""
    return complaints.priority_make_trend(
        working_store(spark, data_dir), RUN.priority_make
    )


def complaint_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a model's complaint count spikes above its recent baseline."""
    return complaints.complaint_spikes(working_store(spark, data_dir))


def recalls_with_investigations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each recall campaign to the investigations that it references."""
    return defects.recalls_with_investigations(working_store(spark, data_dir))


def investigation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each investigation's duration and resulting recalls."""
    return defects.investigation_outcomes(
        working_store(spark, data_dir), RUN.as_of.date()
    )


def complaints_around_recalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints about each campaign's vehicles in the 180 days before and after the recall."""
    return defects.complaints_around_recalls(working_store(spark, data_dir))


def complaints_before_investigations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the complaints, injuries and deaths reported before each investigation opened."""
    return defects.complaints_before_investigations(working_store(spark, data_dir))


def defect_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked campaigns and investigations into connected components."""
    return defects.defect_families(working_store(spark, data_dir))


def vehicle_safety_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize complaints, recalls, investigations and ratings for each catalog vehicle."""
    return vehicles.vehicle_safety_profile(working_store(spark, data_dir))


def harm_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reported crashes and injuries by star rating and collision-warning equipment."""
    return vehicles.harm_by_rating(working_store(spark, data_dir))


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity intervals of each variant's overall rating."""
    return vehicles.rating_history(working_store(spark, data_dir))


def linked_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vehicles for which the API returns the same complaints."""
    return vehicles.linked_vehicles(working_store(spark, data_dir))


def sales_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints excluded from the complaint rate because no sales row lists their make."""
    return parents.sales_coverage(working_store(spark, data_dir))


def parent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank parent companies by complaints per vehicle sold, with their recall and investigation counts."""
    return parents.parent_scorecard(working_store(spark, data_dir))
