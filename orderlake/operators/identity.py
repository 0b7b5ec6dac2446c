"""Identity resolution: group a person's accounts so that customer statistics count them once."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import strip
from orderlake.operators.components import connected_components
from orderlake.operators.skew import skew_aware_join

_PLACEHOLDER_SUFFIX = ".invalid"


def _build_shared_email_edges(accounts: DataFrame) -> DataFrame:
    """Link each account to the smallest customer id sharing its email, giving n - 1 edges instead of all pairs."""
    address = F.col("address")
    # Lowercase only ASCII letters; `lower` would also merge distinct non-ASCII addresses.
    normalized_email = F.translate(
        strip(F.col("email")), string.ascii_uppercase, string.ascii_lowercase
    )
    account_emails = accounts.select(
        "customer_id", normalized_email.alias("address")
    ).filter(address.contains("@") & ~address.endswith(_PLACEHOLDER_SUFFIX))
    shared_emails = (
        account_emails.groupBy("address")
        .agg(
            F.min("customer_id").alias("source"),
            F.max("customer_id").alias("last_holder"),
        )
        .filter(F.col("source") != F.col("last_holder"))
    )
    return (
        skew_aware_join(
            account_emails,
            shared_emails.select("address", "source"),
            ["address"],
            "inner",
        )
        .filter(F.col("customer_id") != F.col("source"))
        .select("source", F.col("customer_id").alias("target"))
        .distinct()
    )


def resolve_identities(accounts: DataFrame) -> DataFrame:
    """Return one row per customer id with its identity group, based on shared email addresses.

    `accounts` may contain any number of versions of an id. `group_id` is the group's smallest id and
    `group_size` is its number of ids. Placeholder addresses and addresses without "@" are ignored.
    """
    accounts = accounts.select("customer_id", "email").dropna(subset="customer_id")
    labels = connected_components(_build_shared_email_edges(accounts)).toDF(
        "customer_id", "label"
    )
    groups = labels.groupBy("label").agg(
        F.min("customer_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        accounts.select("customer_id")
        .distinct()
        .join(skew_aware_join(labels, groups, ["label"]), "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("group_id", "customer_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
