"""The customer dimension: CDC feed, order enrichment, erasure and identity resolution."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, translate, trim, when

from siltflow.operators.changes import (
    DELETED_COL,
    SEQUENCE_COL,
    START_AT,
    ChangeFeed,
    get_latest_changes,
)
from siltflow.operators.components import connected_components
from siltflow.operators.joins import join_lookup
from siltflow.operators.latest import with_max_as_of_step
from siltflow.operators.ordering import with_max_as_of_time
from siltflow.operators.updates import update_where
from siltflow.shop.feeds import CUSTOMERS, FEED_FIELDS, PROVENANCE_FIELDS
from siltflow.storage.tables import Table

CUSTOMER_FEED = ChangeFeed(
    keys=("customer_id",),
    sequence_by="sequence",
    delete_when="operation = 'DELETE'",
    except_columns=("operation", "sequence", *PROVENANCE_FIELDS),
)
CUSTOMER_VALUES = ("name", "country", "email")


def customer_changes(bronze: DataFrame) -> DataFrame:
    """Select the bronze CDC columns, dropping extra upstream fields that the dimension does not track."""
    return bronze.select(*FEED_FIELDS[CUSTOMERS], *PROVENANCE_FIELDS)


def _change_struct() -> Column:
    return struct(SEQUENCE_COL, DELETED_COL, *CUSTOMER_VALUES)


def _with_customer_state(orders: DataFrame, change_col: str) -> DataFrame:
    change = col(change_col)
    state = (
        when(change.isNull(), "unknown")
        .when(change[DELETED_COL], "deleted")
        .otherwise("current")
    )
    attributes = {
        name: when(~change[DELETED_COL], change[name]) for name in CUSTOMER_VALUES
    }
    enriched = orders.withColumns(
        {
            "customer_state": state,
            "customer_sequence": change[SEQUENCE_COL],
            **attributes,
        }
    )
    return enriched.drop(change_col)


def with_current_customer(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``customer_state`` (current, deleted or unknown), ``customer_sequence`` and current attributes."""
    latest_changes = get_latest_changes(changes, CUSTOMER_FEED).select(
        "customer_id", _change_struct().alias("_change")
    )
    return _with_customer_state(
        join_lookup(orders, latest_changes, ["customer_id"]), "_change"
    )


def with_customer_as_of_batch(orders: DataFrame, change_log: DataFrame) -> DataFrame:
    """Like :func:`with_current_customer`, but use only changes up to each order's ``batch_no``.

    ``change_log`` has the columns of :meth:`ChangeFeed.log` and ``batch_no``.
    """
    joined = with_max_as_of_step(
        orders, change_log, ["customer_id"], "batch_no", _change_struct(), "_change"
    )
    return _with_customer_state(joined, "_change")


def with_customer_as_of_order_time(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the customer version in effect at each ``order_timestamp`` using a point-in-time join.

    A change takes effect at the earliest ``processing_time`` for its customer and sequence, including duplicates
    and conflicting records. Among the changes in effect, the highest sequence is used. Adds ``customer_state``
    (active, deleted or unknown) and, if active, ``start_at``, ``changed_at`` and the customer's attributes.
    """
    versions = (
        CUSTOMER_FEED.log(customer_changes(changes), "processing_time")
        .groupBy("customer_id", col(SEQUENCE_COL).alias(START_AT))
        .agg(
            F.min("processing_time").alias("changed_at"),
            F.max(struct(DELETED_COL, *CUSTOMER_VALUES)).alias("winner"),
        )
        .select(
            "customer_id",
            "changed_at",
            struct(START_AT, "changed_at", "winner.*").alias("_version"),
        )
    )
    joined = with_max_as_of_time(
        orders, versions, ["customer_id"], "order_timestamp", "changed_at", "_version"
    )
    version = col("_version")
    state = (
        when(version.isNull(), "unknown")
        .when(version[DELETED_COL], "deleted")
        .otherwise("active")
    )
    attributes = {
        name: when(~version[DELETED_COL], version[name])
        for name in (START_AT, "changed_at", *CUSTOMER_VALUES)
    }
    return joined.withColumns({"customer_state": state, **attributes}).drop("_version")


def get_deleted_customers(changes: DataFrame) -> DataFrame:
    """Return the ``customer_id`` of each customer whose latest change is a delete."""
    latest_changes = get_latest_changes(
        changes.select("customer_id", "sequence", "operation"), CUSTOMER_FEED
    )
    return latest_changes.filter(col(DELETED_COL)).select("customer_id")


def erase_deleted_customer_ids(orders: Table, changes: DataFrame) -> None:
    """Set ``customer_id`` to null on the stored orders of deleted customers, and flag them as ``erased``.

    Orders appended later have a null ``erased`` flag until the next erasure.
    """
    deleted = get_deleted_customers(changes).withColumn("_gone", lit(True))

    def erase(stored: DataFrame) -> DataFrame:
        is_erased = (
            col("erased").eqNullSafe(True) if "erased" in stored.columns else lit(False)
        )
        joined = join_lookup(
            stored.withColumn("erased", is_erased), deleted, ["customer_id"]
        )
        return update_where(
            joined, col("_gone"), {"customer_id": lit(None), "erased": lit(True)}
        ).drop("_gone")

    orders.rewrite(erase)


def identity_clusters(changes: DataFrame) -> DataFrame:
    """Cluster the accounts that ever shared an email address, directly or transitively.

    Returns customer_id, cluster_id (the cluster's smallest id) and cluster_size. Each account is linked only to
    the smallest id with the same email, so a widely shared placeholder does not create a quadratic number of edges.
    """
    keyed_changes = changes.filter(col("customer_id").isNotNull())
    normalized_email = translate(
        trim("email"), string.ascii_uppercase, string.ascii_lowercase
    ).alias("address")
    customer_emails = keyed_changes.filter(trim("email") != "").select(
        "customer_id", normalized_email
    )
    min_id_by_email = customer_emails.groupBy("address").agg(
        F.min("customer_id").alias("first_id")
    )
    edges = join_lookup(customer_emails, min_id_by_email, ["address"], "inner")

    members = connected_components(edges, "customer_id", "first_id").toDF(
        "customer_id", "cluster_id"
    )
    sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    singletons = keyed_changes.select(
        "customer_id",
        col("customer_id").alias("cluster_id"),
        lit(1).alias("cluster_size"),
    )
    return (
        singletons.unionByName(join_lookup(members, sizes, ["cluster_id"]))
        .groupBy("customer_id")
        .agg(
            F.min("cluster_id").alias("cluster_id"),
            F.max("cluster_size").alias("cluster_size"),
        )
    )
