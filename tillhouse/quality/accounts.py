"""Entity resolution for customer accounts that share contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import prepare_skew_join
from tillhouse.session import materialize


def group_linked_accounts(customer_dim: DataFrame) -> DataFrame:
    """Group accounts linked, directly or transitively, by an email address or phone number.

    Returns one row per ``customer_id``, with the smallest id in its group and the group size.
    """
    components = materialize(connected_components(_shared_contact_edges(customer_dim)))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    members = components.withColumnRenamed("node", "customer_id")
    linked_accounts = members.join(prepare_skew_join(groups, "component"), "component")
    accounts = customer_dim.select("customer_id").distinct()
    return accounts.join(linked_accounts, "customer_id", "left").select(
        "customer_id",
        F.coalesce("group_id", "customer_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _shared_contact_edges(customer_dim: DataFrame) -> DataFrame:
    """Link each account to the smallest id sharing its contact, avoiding an edge for every pair."""
    email = F.when(F.col("email").contains("@"), F.col("email"))
    phone_digits = F.regexp_replace("phone_number", "[^0-9]+", "")
    contacts = customer_dim.select(
        "customer_id", F.explode(F.array(email, phone_digits)).alias("contact")
    ).filter(F.col("contact") != "")
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(
            F.min("customer_id").alias("first_holder"),
            F.max("customer_id").alias("last_holder"),
        )
        .filter(F.col("first_holder") < F.col("last_holder"))
    )
    return (
        contacts.join(prepare_skew_join(shared_contacts, "contact"), "contact")
        .filter(F.col("customer_id") != F.col("first_holder"))
        .select("customer_id", "first_holder")
    )
