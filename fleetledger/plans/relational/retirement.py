"""Retire long-missing servers, whose package links the import would otherwise retain indefinitely."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import functions as F

from fleetledger.functions.dates import MICROS_PER_DAY
from fleetledger.plans.relational.links import link_table, remove_links
from fleetledger.plans.runs import to_epoch_micros
from fleetledger.scratch import materialize_and_count, scratch_scope
from fleetledger.sinks.store import Store

LINK_ARCHIVE = "archived_server_packages"
GRACE_DAYS = 14


class RetirementReport(NamedTuple):
    """Counts of newly retired servers and archived links."""

    servers: int
    links: int


def retire_missing_servers(
    store: Store, days: int = GRACE_DAYS, now: datetime | None = None
) -> RetirementReport:
    """Decommission missing servers last seen more than ``days`` 24-hour periods before ``now``.

    ``now`` defaults to the latest ``last_seen`` of any server, so pausing imports does not retire servers.
    Servers with a null ``last_seen`` stay missing. The links of all decommissioned servers, including earlier
    ones, move unchanged to ``archived_server_packages``. The operation is atomic and idempotent.
    If a retired server reports again, the import creates new links and its old links stay archived.
    """
    if days < 0:
        raise ValueError("days must not be negative")
    status = F.col("inventory_status")
    last_seen = F.unix_micros("last_seen")
    with scratch_scope(), store.transaction():
        servers = store.read("servers")
        now_micros = (
            to_epoch_micros(now)
            if now
            else servers.agg(F.max(last_seen)).first()[0] or 0
        )
        should_retire = (status == "MISSING") & (
            last_seen < now_micros - days * MICROS_PER_DAY
        )
        if retired_count := servers.where(should_retire).count():
            new_status = F.when(should_retire, "DECOMMISSIONED").otherwise(status)
            store.replace("servers", servers.withColumn("inventory_status", new_status))

        decommissioned_ids = (
            store.read("servers").where(status == "DECOMMISSIONED").select("server_id")
        )
        links_to_archive, archived_count = materialize_and_count(
            link_table(store).read(matching=decommissioned_ids)
        )
        if archived_count or LINK_ARCHIVE not in store.tables():
            store.append(LINK_ARCHIVE, links_to_archive)
            remove_links(store, links_to_archive.select("server_id").distinct())
    return RetirementReport(retired_count, archived_count)
