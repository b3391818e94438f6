"""Household resolution: group members linked directly or transitively by a shared phone or email."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.operators.components import connected_components
from aislewise.operators.joins import join_null_safe
from aislewise.sources.scratch import Materializer, materialize

# A contact shared by more members than this is treated as a placeholder entered at checkout, not a household contact.
MAX_MEMBERS_PER_CONTACT = 20


def _normalise_contacts() -> dict[str, Column]:
    return {"phone": F.trim("phone"), "email": F.lower(F.trim("email"))}


def _explode_contacts(members: DataFrame) -> DataFrame:
    """Unpivot to one row per member and `kind` of non-empty `contact`, normalised for matching."""
    normalised_columns = _normalise_contacts()
    contacts = members.withColumns(normalised_columns).unpivot(
        ["member_id", "opted_out"], list(normalised_columns), "kind", "contact"
    )
    return contacts.where("contact <> ''")


def suppress_opted_out_contacts(
    members: DataFrame, max_members: int = MAX_MEMBERS_PER_CONTACT
) -> DataFrame:
    """Null out every phone or email that matches an opted-out member's, unless it is a placeholder.

    Otherwise, a message to a relative with the same contact would reach the member who opted out.
    """
    contact_groups = _explode_contacts(members).groupBy("kind", "contact")
    is_suppressed = F.bool_or("opted_out") & (F.count("*") <= max_members)
    suppression_list = contact_groups.agg(is_suppressed.alias("silenced")).where(
        "silenced"
    )
    for contact_type, normalised in _normalise_contacts().items():
        flagged = members.join(
            suppression_list.where(F.col("kind") == contact_type),
            normalised == F.col("contact"),
            "left",
        )
        members = flagged.withColumn(
            contact_type, F.when(F.col("silenced").isNull(), F.col(contact_type))
        ).select(members.columns)
    return members


def build_contact_edges(
    members: DataFrame, max_members: int = MAX_MEMBERS_PER_CONTACT
) -> DataFrame:
    """Build edges (`one`, `other`) from each member sharing a contact to the smallest member id with that contact."""
    contacts = _explode_contacts(members)
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("member_id").alias("other"), F.count("*").alias("holders"))
        .where(F.col("holders").between(2, max_members))
    )
    edges = join_null_safe(contacts, shared_contacts, ["kind", "contact"]).select(
        F.col("member_id").alias("one"), "other"
    )
    return edges.where("one <> other")


def assign_households(
    members: DataFrame,
    max_members: int = MAX_MEMBERS_PER_CONTACT,
    keep: Materializer = materialize,
) -> DataFrame:
    """Return each member's household id (its smallest member id) and size. Most households have a single member."""
    components = connected_components(
        build_contact_edges(members, max_members), keep
    ).withColumnRenamed("node", "member_id")
    households = components.groupBy("leader").agg(
        F.min("member_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        members.select("member_id")
        .join(join_null_safe(components, households, ["leader"]), "member_id", "left")
        .select(
            "member_id",
            F.coalesce("group_id", "member_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def deduplicate_by_household(audience: DataFrame, households: DataFrame) -> DataFrame:
    """Keep the rows of the audience member with the smallest id in each household from `assign_households`."""
    targeted_members = households.join(audience, "member_id", "left_semi")
    recipients = targeted_members.groupBy("group_id").agg(
        F.min("member_id").alias("member_id")
    )
    return audience.join(recipients, "member_id", "left_semi")
