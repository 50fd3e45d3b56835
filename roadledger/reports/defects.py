"""Reports that link recall campaigns, investigations and complaints."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    date_diff,
    explode,
    lit,
    split,
    struct,
    substring_index,
    when,
)

from roadledger.functions.dates import parse_date_strict
from roadledger.functions.numbers import total
from roadledger.functions.predicates import all_not_null, matches_values
from roadledger.functions.text import null_if_empty
from roadledger.operators.aggregates import count_by_key, with_group_totals
from roadledger.operators.graph import connected_components
from roadledger.operators.hot_keys import with_salted_totals
from roadledger.operators.joins import (
    null_safe_join,
    lookup_counts,
    null_safe_anti_join,
)
from roadledger.operators.timeline import day_range_window, with_event_window_totals
from roadledger.plans.feeds import read_deduplicated_complaints
from roadledger.schemas import INVESTIGATIONS, RECALLS, VEHICLE_KEY
from roadledger.scratch import materialize
from roadledger.sources.store import Store


def recalls_with_investigations(store: Store) -> DataFrame:
    """Return each campaign and action number pair in recalls, with the days from investigation opening to recall."""
    linked_recalls = store.read(RECALLS).filter(
        (col("campaign_number") != "") & (col("action_number") != "")
    )
    pairs = linked_recalls.groupBy("campaign_number", "action_number").agg(
        count_distinct(struct(*VEHICLE_KEY)).alias("vehicle_count"),
        F.min(parse_date_strict("report_received_date")).alias("reported_on"),
    )
    investigations = (
        store.read(INVESTIGATIONS)
        .groupBy("action_number")
        .agg(lit(True).alias("investigation_found"), *_open_close_dates())
    )
    joined = null_safe_join(pairs, investigations, ["action_number"], "left").fillna(
        False, subset=["investigation_found"]
    )
    return joined.withColumn("days_to_recall", date_diff("reported_on", "opened_on"))


def investigation_outcomes(store: Store, as_of: date) -> DataFrame:
    """Summarize each investigation's duration (up to `as_of` if still open) and the recall campaigns it references."""
    recalls = store.read(RECALLS).filter(col("campaign_number") != "")
    campaigns = recalls.groupBy("campaign_number").agg(
        count_distinct(struct(*VEHICLE_KEY)).alias("vehicles"),
        F.min(parse_date_strict("report_received_date")).alias("reported_on"),
    )
    campaign_refs = (
        store.read(INVESTIGATIONS)
        .filter(all_not_null("action_number"))
        .groupBy("action_number", null_if_empty("campno").alias("campaign_number"))
        .agg(*_open_close_dates())
    )
    campaign_links = materialize(
        null_safe_join(campaign_refs, campaigns, ["campaign_number"], "left"),
        "campaign_links",
    )
    investigations = campaign_links.groupBy("action_number").agg(
        F.min("opened_on").alias("opened_on"),
        F.max("closed_on").alias("closed_on"),
        F.count("campaign_number").alias("campaigns_named"),
        F.count("vehicles").alias("campaigns_found"),
        coalesce(F.max("vehicles"), lit(0)).alias("in_largest"),
        F.min("reported_on").alias("first_recall_on"),
    )
    extra_vehicle_counts = _count_vehicles_outside_largest_campaign(
        campaign_links.filter(all_not_null("vehicles")), recalls
    )
    return lookup_counts(
        investigations, extra_vehicle_counts, ["action_number"]
    ).select(
        "action_number",
        "opened_on",
        "closed_on",
        date_diff(coalesce("closed_on", lit(as_of)), "opened_on").alias("days_open"),
        "campaigns_named",
        "campaigns_found",
        (col("in_largest") + col("beyond_largest")).alias("recalled_vehicles"),
        "first_recall_on",
    )


def complaints_around_recalls(store: Store, window_days: int = 180) -> DataFrame:
    """Count complaints about each campaign's vehicles in the `window_days` before and after its report date.

    The report date is the first day of the after window.
    """
    complaint_sum = F.sum("complaint_count")
    totals = {
        "before_count": complaint_sum.over(
            day_range_window(VEHICLE_KEY, -window_days, -1)
        ),
        "after_count": complaint_sum.over(
            day_range_window(VEHICLE_KEY, 0, window_days - 1)
        ),
    }
    campaigns = _vehicles_with_case_date(
        store.read(RECALLS), "campaign_number", "report_received_date"
    )
    return (
        with_event_window_totals(
            campaigns, _complaint_events(store), VEHICLE_KEY, totals
        )
        .groupBy("campaign_number", col("day").alias("reported_on"))
        .agg(*(total(name).alias(name) for name in totals))
    )


def complaints_before_investigations(store: Store) -> DataFrame:
    """Sum the complaints, injuries and deaths reported for each investigation's vehicles before it opened.

    `warning_days` is the time from the earliest of those complaints to the opening date.
    """
    lookback_window = day_range_window(VEHICLE_KEY, None, -1)
    sum_columns = {
        "complaint_count": "complaint_count",
        "injuries": "number_of_injuries",
        "deaths": "number_of_deaths",
    }
    totals = {
        name: F.sum(column).over(lookback_window)
        for name, column in sum_columns.items()
    }
    totals["first_filed"] = F.min(
        when(all_not_null("complaint_count"), col("day"))
    ).over(lookback_window)
    investigations = _vehicles_with_case_date(
        store.read(INVESTIGATIONS), "action_number", "odate"
    )
    warning_days = F.max(date_diff("day", "first_filed"))
    return (
        with_event_window_totals(
            investigations,
            _complaint_events(store, "number_of_injuries", "number_of_deaths"),
            VEHICLE_KEY,
            totals,
        )
        .groupBy("action_number", col("day").alias("opened_on"))
        .agg(
            *(total(name).alias(name) for name in sum_columns),
            warning_days.alias("warning_days"),
        )
    )


def defect_families(store: Store) -> DataFrame:
    """Assign each campaign and investigation to a family: its connected component in the graph of their links."""

    def build_node_id(node_type: str, column: str) -> Column:
        return concat(lit(f"{node_type}:"), null_if_empty(column)).alias(node_type)

    id_pairs = store.read(RECALLS).select("campaign_number", "action_number")
    id_pairs = id_pairs.union(
        store.read(INVESTIGATIONS).select("campno", "action_number")
    )
    edges = id_pairs.select(
        build_node_id("campaign", "campaign_number"),
        build_node_id("investigation", "action_number"),
    )
    nodes = (
        edges.select(explode(array(*edges.columns)).alias("node"))
        .filter(all_not_null("node"))
        .distinct()
    )
    members = null_safe_join(
        nodes, connected_components(edges.distinct()), ["node"], "left"
    ).select(
        substring_index("node", ":", 1).alias("member_kind"),
        split("node", ":", 2)[1].alias("member_number"),
        coalesce("component", "node").alias("family_id"),
    )
    member_counts = {
        f"{node_type}_count": count_if(matches_values(member_kind=node_type))
        for node_type in edges.columns
    }
    totals = (count.alias(name) for name, count in member_counts.items())
    families = with_salted_totals(members, ["family_id"], ["member_number"], *totals)
    return families.select(*members.columns, *member_counts)


def _open_close_dates() -> list[Column]:
    return [
        F.min(parse_date_strict("odate")).alias("opened_on"),
        F.max(parse_date_strict("cdate")).alias("closed_on"),
    ]


def _count_vehicles_outside_largest_campaign(
    campaign_links: DataFrame, recalls: DataFrame
) -> DataFrame:
    """Count each investigation's distinct recalled vehicles that are not in its largest campaign.

    The largest campaign is never expanded to vehicle rows, which avoids join fan-out when many investigations
    reference the same large campaign.
    """
    recalled_vehicles = recalls.select(*RECALLS.key).distinct()
    largest_campaign = F.max(struct("vehicles", "campaign_number"))[
        "campaign_number"
    ].alias("largest")
    other_campaigns = with_group_totals(
        campaign_links, ["action_number"], largest_campaign
    ).filter(col("campaign_number") != col("largest"))
    candidates = null_safe_join(
        other_campaigns, recalled_vehicles, ["campaign_number"]
    ).select("action_number", col("largest").alias("campaign_number"), *VEHICLE_KEY)
    return count_by_key(
        null_safe_anti_join(candidates.distinct(), recalled_vehicles, RECALLS.key),
        ["action_number"],
        "beyond_largest",
    )


def _vehicles_with_case_date(
    df: DataFrame, case_key: str, date_column: str
) -> DataFrame:
    """Return the distinct vehicles of each campaign or investigation, with the case's earliest date as `day`."""
    vehicles = (
        df.filter(all_not_null(case_key))
        .groupBy(case_key, *VEHICLE_KEY)
        .agg(F.min(parse_date_strict(date_column)).alias("own"))
    )
    return (
        with_group_totals(vehicles, [case_key], F.min("own").alias("day"))
        .filter(all_not_null("day"))
        .drop("own")
    )


def _complaint_events(store: Store, *measures: str) -> DataFrame:
    """Return complaints as events with a vehicle key, filing `day`, `complaint_count` of 1 and the given measures."""
    complaints = read_deduplicated_complaints(
        store, *VEHICLE_KEY, "date_complaint_filed", *measures
    )
    filing_date = parse_date_strict("date_complaint_filed").alias("day")
    events = complaints.select(
        *VEHICLE_KEY, filing_date, lit(1).alias("complaint_count"), *measures
    )
    return events.filter(all_not_null(*VEHICLE_KEY, "day"))
