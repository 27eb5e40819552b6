"""Detection of duplicate server records and package id collisions, which a keyed load would silently merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.servers import hostname, package_doc_id, package_list
from fleetledger.functions.text import null_if
from fleetledger.operators.joins import lookup
from fleetledger.plans.sightings import explode_entries, filter_non_null_uuid
from fleetledger.schemas import BUILD, SERVER
from fleetledger.scratch import materialize


def find_duplicate_servers(records: DataFrame) -> DataFrame:
    """Return uuids with multiple records in a run, classified by how those records differ.

    A ``clone`` has multiple hostnames, a ``conflict`` differs in other fields, and a ``repeat`` is an exact duplicate.
    Package lists are compared only for the few duplicated uuids.
    """
    key_columns = ["run_id", "uuid"]
    records = filter_non_null_uuid(records)
    duplicate_keys = materialize(
        records.groupBy(*key_columns).count().where("count > 1").select(*key_columns)
    )
    packages = F.coalesce(package_list(*BUILD, "installtime"), F.array())
    variants = (
        lookup(records, duplicate_keys, key_columns, "left_semi")
        .groupBy("run_id", *SERVER, "name", packages)
        .agg(F.count("*").alias("records"), F.max("record_id").alias("record_id"))
    )
    servers = variants.groupBy(*key_columns).agg(
        F.sum("records").alias("records"),
        F.max("record_id").alias("winner_record_id"),
        F.count("*").alias("variants"),
        F.count_distinct(null_if(hostname(), "")).alias("hostnames"),
    )
    kind = (
        F.when(F.col("hostnames") > 1, "clone")
        .when(F.col("variants") > 1, "conflict")
        .otherwise("repeat")
    )
    return servers.withColumn("kind", kind)


def find_id_collisions(records: DataFrame) -> DataFrame:
    """Return the flat-table ids shared by different (server, build) pairs within a run.

    For a given id, the lengths of its five fields uniquely identify the pair. A first pass over only
    hashes and lengths finds the few candidate collisions, so that only their entries are shuffled.
    """
    length_columns = [f"{field}_length" for field in ("uuid", *BUILD)]
    entry_ids = explode_entries(records, ["run_id", "uuid"]).select(
        "run_id",
        package_doc_id().alias("doc_id"),
        F.xxhash64(package_doc_id()).alias("id_hash"),
        *(
            F.coalesce(F.octet_length(field), F.lit(-1)).alias(f"{field}_length")
            for field in ("uuid", *BUILD)
        ),
    )
    max_length_range = F.greatest(
        *(F.max(column) - F.min(column) for column in length_columns)
    )
    candidate_hashes = materialize(
        entry_ids.groupBy("id_hash")
        .agg(max_length_range.alias("spread"))
        .where("spread > 0")
        .drop("spread")
    )
    id_counts = (
        lookup(entry_ids, candidate_hashes, ["id_hash"], "left_semi")
        .groupBy("run_id", "doc_id")
        .agg(
            F.count_distinct(*length_columns).alias("tuples"),
            F.count("*").alias("entries"),
        )
    )
    return id_counts.where("tuples > 1")
