"""Passenger cohort analysis and duplicate account detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.dates import month_label, month_index, period_start
from tripmill.functions.numbers import percentage
from tripmill.functions.trips import is_completed, trip_fare
from tripmill.operators.components import connected_components
from tripmill.operators.joins import with_group_aggregates
from tripmill.operators.reshape import explode_labelled_values
from tripmill.scratch import stage


def compute_cohort_activity(passengers: DataFrame, trips: DataFrame) -> DataFrame:
    """Aggregate active passengers, trips and fares by sign-up month and months since sign-up.

    Only completed trips count. They are pre-aggregated to one row per passenger and month, which
    limits join skew and avoids a distinct count.
    """
    cohorts = passengers.select(
        "passenger_id", period_start(F.col("created_at"), "month").alias("cohort")
    )
    monthly_totals = (
        trips.filter(is_completed())
        .groupBy("passenger_id", month_index(F.col("requested_at")).alias("month"))
        .agg(F.count("*").alias("trips"), F.sum(trip_fare()).alias("fares"))
    )
    activity = (
        monthly_totals.join(cohorts, "passenger_id")
        .groupBy(
            "cohort",
            (F.col("month") - month_index(F.col("cohort"))).alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_passengers"),
            F.sum("trips").alias("trip_count"),
            F.sum("fares").alias("fares"),
        )
    )
    return activity.join(
        cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_size")), "cohort"
    ).select(
        month_label(F.col("cohort")).alias("cohort_month"),
        "months_since",
        "cohort_size",
        "active_passengers",
        percentage(F.col("active_passengers"), F.col("cohort_size")).alias(
            "active_pct"
        ),
        "trip_count",
        F.col("fares").cast("decimal(24,2)").alias("total_fare"),
    )


def find_duplicate_accounts(passengers: DataFrame) -> DataFrame:
    """Assign each passenger to a group of accounts transitively linked by a shared email or phone number.

    Groups are the connected components of a graph whose nodes are shared contacts and whose edges
    are accounts with two of them. Each contact is a single node however many accounts use it,
    which avoids pairwise account comparisons.
    """
    edges = stage(_find_shared_contacts(passengers))
    labelled_edges = edges.join(
        connected_components(edges), F.col("a") == F.col("node"), "left"
    )
    members = stage(
        labelled_edges.select(
            "passenger_id", F.coalesce("component", "a").alias("component")
        )
    )
    groups = with_group_aggregates(
        members, ["component"], {"first": F.min("passenger_id"), "size": F.count("*")}
    )
    return passengers.join(groups, "passenger_id", "left").select(
        "passenger_id",
        F.coalesce("first", "passenger_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def _find_shared_contacts(passengers: DataFrame) -> DataFrame:
    """Return each account that shares a contact, with its shared contact IDs as ``a`` and ``b``.

    The two IDs are equal if the account shares only one contact. Emails are trimmed and lowercased,
    and phone numbers are reduced to digits. A contact's ID is the lowest ``passenger_id`` that uses it.
    """
    normalized_contacts = {
        "email": F.lower(F.trim("email")),
        "phone": F.regexp_replace("phone_number", "[^0-9]", ""),
    }
    contacts = passengers.select(
        "passenger_id", explode_labelled_values(normalized_contacts, "kind", "contact")
    ).filter("contact != ''")
    contact_stats = contacts.groupBy("kind", "contact").agg(
        F.min("passenger_id").alias("first"), F.count("*").alias("size")
    )
    shared_contacts = contacts.join(
        stage(contact_stats.filter("size > 1")), ["kind", "contact"]
    )
    return shared_contacts.groupBy("passenger_id").agg(
        F.min("first").alias("a"), F.max("first").alias("b")
    )
