"""The three-section ride report: revenue by city, drivers eligible for a loyalty bonus, outcomes by status."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.text import pad_left, pad_right
from tripmill.operators.reshape import union_all
from tripmill.operators.windows import with_row_number
from tripmill.plans.rides import reports
from tripmill.schema import Field, TableSpec
from tripmill.scratch import stage
from tripmill.sources.generated import create_literal_df
from tripmill.sources.table import Table

logger = logging.getLogger(__name__)

SECTION_TITLES = {
    "revenue": "Revenue by pickup city",
    "loyalty": "Drivers due a loyalty bonus",
    "outcomes": "Outcomes by status",
}

REPORT_TEXT = TableSpec("ride_report", (Field("line", "string"),))


def _build_sections(rides: DataFrame, loyalty_threshold: int) -> DataFrame:
    label = pad_right(F.col("label"), 25)
    count = pad_left(F.col("ride_count"), 4)
    revenue = reports.compute_city_revenue(rides).toDF(
        "label", "ride_count", "total_revenue", "average", "line"
    )
    loyalty = reports.find_loyal_drivers(rides, loyalty_threshold).toDF(
        "label", "ride_count"
    )
    outcomes = reports.summarise_by_status(rides).toDF("label", "ride_count", "average")
    outcome_line = F.format_string(
        "%s | rides: %s | avg distance: %s km",
        label,
        count,
        F.format_number("average", 2),
    )
    sections = {
        "revenue": revenue,
        "loyalty": loyalty.withColumn(
            "line", F.format_string("%s | completed rides: %s", label, count)
        ),
        "outcomes": outcomes.withColumn("line", outcome_line),
    }
    return union_all(
        df.withColumn("section", F.lit(name)) for name, df in sections.items()
    )


def build_report_rows(
    rides: DataFrame, loyalty_threshold: int = reports.LOYALTY_THRESHOLD
) -> DataFrame:
    """Return all report rows, each with its ``position`` within its section and a formatted ``line``.

    Cities are ranked by revenue, drivers and statuses by ride count; ties are broken by label.
    """
    report_rows = stage(_build_sections(rides, loyalty_threshold))
    row_counts = dict(report_rows.groupBy("section").count().collect())
    for section, title in SECTION_TITLES.items():
        logger.info("%s: %d rows", title, row_counts.get(section, 0))
    ranked = with_row_number(
        report_rows,
        ["section"],
        [F.coalesce("total_revenue", "ride_count").desc(), "label"],
        "position",
    )
    return ranked.select(
        "section", "label", "position", "ride_count", "total_revenue", "average", "line"
    )


def render_report_text(report_rows: DataFrame) -> DataFrame:
    """Return the report lines in display order, with a heading for every section, including empty ones."""
    titles = [
        {"section": name, "position": 0, "line": f"== {title} =="}
        for name, title in SECTION_TITLES.items()
    ]
    headings = create_literal_df(
        report_rows.sparkSession, titles, "section string, position bigint, line string"
    )
    section_order = F.array_position(F.lit(list(SECTION_TITLES)), F.col("section"))
    return (
        union_all([headings, report_rows])
        .orderBy(section_order, "position")
        .select("line")
    )


def publish_report(
    rides: DataFrame, root: str, loyalty_threshold: int = reports.LOYALTY_THRESHOLD
) -> DataFrame:
    """Build the report, write its text under ``root`` and return its rows. Exceptions are logged and re-raised."""
    report_table = Table.under(rides.sparkSession, root, REPORT_TEXT, format="text")
    try:
        logger.info("building the ride report")
        report_rows = build_report_rows(rides, loyalty_threshold)
        report_table.replace(render_report_text(report_rows))
    except Exception:
        logger.exception("the ride report failed")
        raise
    logger.info("ride report written to %s", *report_table.folders())
    return report_rows
