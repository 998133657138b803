"""Renter accounts that probably belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstat.operators.components import component_labels
from fleetstat.session import checkpointed


def _comparable(column: str) -> Column:
    """Text without case and surrounding white space; NULL if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(column, r"^\s+|\s+$", "")), F.lit(""))


def _shortened(rows: DataFrame, text: str, most: int) -> DataFrame:
    """``rows`` once for every way to take up to ``most`` characters out of ``text``.

    Characters are taken from left to right, so no choice comes twice.
    """
    rows = rows.withColumn("__from", F.lit(1))
    for _ in range(most):
        at = F.explode(F.sequence("__from", F.length(text) + 1)).alias("__at")
        rows = rows.select("*", at).withColumn(
            text, F.concat(F.substring(F.col(text), F.lit(1), F.col("__at") - 1), F.substr(F.col(text), F.col("__at") + 1))
        ).withColumn("__from", F.col("__at")).drop("__at")
    return rows.drop("__from")


def _met_by_remains(accounts: DataFrame, max_edits: int) -> DataFrame:
    """Pairs of ``accounts`` with one name whose emails become equal when up to ``max_edits`` characters are taken out of each.

    No two emails at most ``max_edits`` apart are missed, and accounts are never all compared with each other.
    """
    rests = _shortened(accounts.withColumn("left", F.col("email")), "left", max_edits)
    name = F.xxhash64("first_name", "last_name").alias("name")
    keys = rests.select(F.xxhash64("first_name", "last_name", "left").alias("key"), name, "user_id", "email").distinct()
    return _pairs(checkpointed(keys), ["key", "name"])


def _pairs(accounts: DataFrame, by: list[str]) -> DataFrame:
    """Accounts ``a`` and ``b`` that agree in the columns ``by``, with their differing emails."""
    first = accounts.select(*by, F.col("user_id").alias("a"), "email")
    second = accounts.select(*by, F.col("user_id").alias("b"), F.col("email").alias("other"))
    return first.join(second, by).where("email < other").select("a", "b", "email", "other")


def similar_accounts(accounts: DataFrame, max_edits: int, compare_up_to: int = 1000) -> DataFrame:
    """Pairs ``(a, b)`` of accounts with the same first and last name and emails at most ``max_edits`` apart.

    ``accounts`` has one row per name and email. Up to ``compare_up_to`` accounts with one name are compared with each
    other, which moves each of them once. More of them meet by what is left of their emails without a few characters:
    that takes hundreds of short rows for each email, but does not grow with the square of their number.
    """
    name = ["first_name", "last_name"]
    shared = accounts.groupBy(*name).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    several = checkpointed(accounts.join(shared, name))
    met = _pairs(several.where(F.col("n") <= compare_up_to), name)
    crowded = several.where(F.col("n") > compare_up_to)
    if not crowded.isEmpty():
        met = met.union(_met_by_remains(crowded, max_edits))
    return met.where(F.levenshtein("email", "other", max_edits) >= 0).select("a", "b").distinct()


def duplicate_renters(users: DataFrame, max_edits: int = 2) -> DataFrame:
    """Accounts linked to others, with the person they probably belong to.

    Accounts are linked by an equal email, or by equal names and emails at most ``max_edits`` apart, also
    through others. ``person_id`` is the person's least user id. An email that many accounts share links each of
    them to one of them, not to all others.
    """
    rows = checkpointed(users.select(
        "user_id", *[_comparable(c).alias(c) for c in ("first_name", "last_name", "email")]).where("user_id IS NOT NULL").distinct())
    owners = rows.where("email IS NOT NULL").groupBy("email").agg(F.min("user_id").alias("a"))
    same_email = rows.join(owners, "email").select("a", F.col("user_id").alias("b"))
    # Names matter row by row: each pair of emails is linked through accounts that hold them with one name.
    named = rows.dropna().groupBy("first_name", "last_name", "email").agg(F.min("user_id").alias("user_id"))
    labels = component_labels(same_email.union(similar_accounts(named, max_edits)))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("accounts"))
    return labels.join(sizes, "component").select(F.col("node").alias("user_id"), F.col("component").alias("person_id"), "accounts")
