"""Merge request flow metrics: lead times, backlogs, state changes and namespace totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.dates import (
    MICROS_PER_HOUR,
    instant,
    leading_date,
    micros_between,
    utc_date,
)
from fleetledger.functions.evaluation import evaluate_once
from fleetledger.operators.joins import lookup
from fleetledger.operators.ordered import interpolated_quantile, sort_groups
from fleetledger.plans.merge_requests.report import (
    MERGE_REQUEST_KEY,
    get_latest_fetches,
)


def compute_lead_times(merge_requests: DataFrame) -> DataFrame:
    """Compute the exact mean, median and 90th percentile lead time in hours per project and merge month.

    The calculation uses decimal microseconds, so the results do not depend on row order.
    """
    group_keys = ["project_id", "month"]
    micros = micros_between(
        instant(F.col("created_at")), instant(F.col("merged_at"))
    ).cast("decimal(18)")
    merged = merge_requests.where("state = 'merged'").select(
        *MERGE_REQUEST_KEY,
        F.substring("merged_at", 1, 7).alias("month"),
        evaluate_once(micros).alias("micros"),
    )
    ranked = (
        sort_groups(merged.where("micros >= 0"), group_keys, ["micros", "iid"])
        .with_row_number("place", "size")
        .rows()
    )
    quantile_args = F.col("micros"), F.col("place"), F.col("size")
    statistics = {
        "mean_hours": F.sum("micros").cast("double") / F.count("*"),
        "median_hours": interpolated_quantile(*quantile_args, 0.5).cast("double"),
        "p90_hours": interpolated_quantile(*quantile_args, 0.9).cast("double"),
    }
    statistics_in_hours = [
        (value / MICROS_PER_HOUR).alias(name) for name, value in statistics.items()
    ]
    return ranked.groupBy(*group_keys).agg(
        F.count("*").alias("merged"), *statistics_in_hours
    )


def compute_open_backlog(fetches: DataFrame) -> DataFrame:
    """Compute the count and age of open merge requests per project and month end, through the last fetch's month.

    A closed merge request has no close date, so its last update is used as a proxy.
    """
    state = F.col("state")
    updated_date = leading_date(F.col("updated_at"))
    end_date = F.when(
        state == "merged", F.coalesce(leading_date(F.col("merged_at")), updated_date)
    ).otherwise(updated_date)
    max_month = fetches.agg(_month_number(utc_date(F.max("fetched_at")))).scalar()
    open_intervals = get_latest_fetches(fetches).select(
        "project_id",
        leading_date(F.col("created_at")).alias("start"),
        F.when(state.isin("merged", "closed"), _month_number(end_date) - 1)
        .otherwise(max_month)
        .alias("last_month"),
    )
    first = _month_number(F.col("start"))
    last = F.least("last_month", max_month)
    open_months = open_intervals.dropna().withColumn(
        "month", F.explode(F.when(first <= last, F.sequence(first, last)))
    )
    month_end = F.expr("last_day(make_date(month DIV 12, month % 12 + 1, 1))")
    age_days = F.datediff("month_end", "start")
    return (
        open_months.withColumn("month_end", month_end)
        .groupBy("project_id", "month_end")
        .agg(
            F.count("*").alias("open_count"),
            F.count_if(age_days > 30).alias("over_30_days"),
            F.max(age_days).alias("oldest_days"),
        )
    )


def detect_state_changes(fetches: DataFrame) -> DataFrame:
    """Return each fetch in which a merge request's state differs from the previous fetch.

    After deduplication a merge request has one row per sync, which is few enough for a plain window.
    """
    fetch_window = Window.partitionBy(*MERGE_REQUEST_KEY).orderBy("fetched_at")
    changes = (
        fetches.select(*MERGE_REQUEST_KEY, "fetched_at", "state")
        .distinct()
        .withColumn(
            "previous", F.lag(F.struct("state", "fetched_at")).over(fetch_window)
        )
        .where("previous IS NOT NULL AND NOT previous.state <=> state")
        .withColumn("change_no", F.row_number().over(fetch_window))
    )
    return changes.selectExpr(
        *MERGE_REQUEST_KEY,
        "change_no",
        "previous.state AS from_state",
        "state AS to_state",
        "previous.fetched_at AS previous_fetched_at",
        "fetched_at",
        "previous.state <=> 'closed' AND state <=> 'opened' AS reopened",
    )


def compute_namespace_totals(
    merge_requests: DataFrame, projects: DataFrame
) -> DataFrame:
    """Count projects, merge requests by state and distinct authors at every level of the namespace hierarchy."""
    states = ("opened", "merged", "closed")
    author_counts = merge_requests.groupBy("project_id", "author.username").agg(
        F.count("*").alias("total"),
        *(F.count_if(F.col("state") == state).alias(state) for state in states),
    )
    facts = lookup(author_counts, projects, ["project_id"]).unionByName(
        projects.withColumn("projects", F.lit(1)), allowMissingColumns=True
    )
    path = F.col("path_with_namespace")
    max_depth = F.size(F.split(path, "/")) - 1
    levels = facts.withColumn(
        "depth", F.explode(F.when(max_depth > 0, F.sequence(F.lit(1), max_depth)))
    )
    return levels.groupBy(
        F.expr("substring_index(path_with_namespace, '/', depth)").alias("namespace"),
        "depth",
    ).agg(
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("projects", "total", *states)
        ),
        F.count_distinct("username").alias("authors"),
    )


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1
