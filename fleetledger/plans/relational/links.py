"""Incremental updates to the server-to-build link table.

Most servers report the same packages from day to day, so a digest of each server's links is stored for change
detection. Build ids are looked up only for servers whose digest changed, and only their buckets are rewritten.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.evaluation import evaluate_once
from fleetledger.functions.install_time import local_time, local_time_status
from fleetledger.functions.servers import package_list
from fleetledger.operators.joins import lookup
from fleetledger.operators.keyed import replace_child_rows
from fleetledger.plans.relational.dimensions import get_package_version_ids
from fleetledger.schemas import BUILD
from fleetledger.session import run_concurrently
from fleetledger.sinks.files import JSON_OPTIONS
from fleetledger.sinks.keyed_table import BucketedTable, KeyedTable
from fleetledger.sinks.store import Store


def link_table(store: Store) -> BucketedTable:
    return BucketedTable(store, "server_packages", ["server_id"])


def link_digests(store: Store) -> KeyedTable:
    """Return the table of per-server link digests.

    A server without a digest, such as one from the initial tables, counts as changed when it next reports.
    """
    return KeyedTable(store, "link_digests", ["server_id"])


def entry_reject_reason(get_field: Callable[[str], Column] = F.col) -> Column:
    """Return the reject reason for a package entry, or null if it is valid. ``get_field`` resolves its fields by name."""
    null_checks = [F.when(get_field(name).isNull(), f"no {name}") for name in BUILD]
    return F.coalesce(
        *null_checks,
        F.when(
            local_time_status(get_field("installtime")) == "invalid",
            "invalid installtime",
        ),
    )


def find_changed_servers(store: Store, latest_records: DataFrame) -> DataFrame:
    """Return ``server_id``, ``links`` and ``digest`` for each server whose latest record differs from its stored links.

    The comparison ignores package list order, invalid entries and superseded duplicates.
    """
    server_links = _with_links(latest_records)
    hashed_links = server_links.withColumn(
        "digest", F.unhex(F.sha2(F.to_json("links", JSON_OPTIONS), 256))
    )
    digest_table = link_digests(store)
    return (
        hashed_links.join(digest_table.read(), ["server_id", "digest"], "left_anti")
        if digest_table.exists()
        else hashed_links
    )


def replace_links(store: Store, changed_servers: DataFrame) -> None:
    """Replace the links of each server returned by :func:`find_changed_servers`, even if its new list is empty.

    The referenced builds must already be stored.
    """
    table = link_table(store)
    exploded_links = changed_servers.select("server_id", F.inline("links")).select(
        "server_id", "build.*", "install_time"
    )
    new_links = lookup(exploded_links, get_package_version_ids(store), BUILD).select(
        *table.read().columns
    )

    def merge_links(existing_links: DataFrame, servers: DataFrame) -> DataFrame:
        return replace_child_rows(existing_links, new_links, servers, "server_id")

    with store.transaction():
        run_concurrently(
            store.spark,
            partial(table.update, changed_servers.select("server_id"), merge_links),
            partial(
                link_digests(store).upsert,
                changed_servers.select("server_id", "digest"),
            ),
        )


def remove_links(store: Store, servers: DataFrame) -> None:
    """Delete the links of ``servers`` by ``server_id``, and their digests so that a later report restores the links."""
    with store.transaction():
        run_concurrently(
            store.spark,
            *(
                partial(get_table(store).delete, servers)
                for get_table in (link_table, link_digests)
            ),
        )


def _with_links(records: DataFrame) -> DataFrame:
    """Return each record's valid links as a sorted array, deduplicated by build and keeping the last entry."""

    def to_link(entry: Column, index: Column) -> Column:
        build = F.struct(*(entry[name].alias(name) for name in BUILD)).alias("build")
        link = F.struct(
            build,
            (-index).alias("earliness"),
            local_time(entry["installtime"]).alias("install_time"),
        )
        return F.when(entry_reject_reason(entry.getField).isNull(), link)

    def is_last_entry_for_build(link: Column, index: Column) -> Column:
        return ~link["build"].eqNullSafe(F.get("sorted", index - 1)["build"])

    valid_links = F.array_compact(
        F.transform(package_list(*BUILD, "installtime"), to_link)
    )
    sorted_links = records.select(
        "server_id",
        evaluate_once(F.sort_array(F.coalesce(valid_links, F.array()))).alias("sorted"),
    )
    deduplicated_links = F.transform(
        F.filter("sorted", is_last_entry_for_build),
        lambda link: link.dropFields("earliness"),
    )
    return sorted_links.select("server_id", deduplicated_links.alias("links"))
