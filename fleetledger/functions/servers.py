"""Column expressions over a server record and its list of installed packages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetledger.functions.text import null_if
from fleetledger.schemas import BUILD

_UUID_PATTERN = (
    r"\A\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)


def hostname() -> Column:
    """Return the record's ``name``, falling back to ``naam`` if it is null or empty."""
    return F.coalesce(null_if(F.col("name"), ""), F.col("naam"))


def is_uuid(text: Column) -> Column:
    return text.rlike(_UUID_PATTERN)


def package_count() -> Column:
    """Return the number of packages including duplicates, or 0 for a null list."""
    return F.coalesce(F.array_size("extra_packages.name"), F.lit(0))


def package_list(*fields: str) -> Column:
    """Project the package list to ``fields``, exposing each entry's ``name`` as ``package``.

    Zipping the fields instead of using ``transform`` lets the scan prune unused nested columns.
    """
    return F.arrays_zip(
        *(
            F.col(f"extra_packages.{'name' if field == 'package' else field}").alias(
                field
            )
            for field in fields
        )
    )


def package_names() -> Column:
    """Return the distinct non-null package names sorted bytewise. A null list yields an empty array."""
    names = F.sort_array(
        F.array_except("extra_packages.name", F.array(F.lit(None).cast("string")))
    )
    return F.coalesce(names, F.array())


def package_doc_id() -> Column:
    """Return the row id for the flat package table: uuid and build joined by ``_``, with nulls as ``None``."""
    return join_id_fields("uuid", *BUILD)


def join_id_fields(*fields: Column | str) -> Column:
    """Concatenate consecutive id fields in the format used by :func:`package_doc_id`."""
    return F.concat_ws("_", *(F.coalesce(field, F.lit("None")) for field in fields))


def server_doc_id() -> Column:
    """Return the row id for the server table: the uuid, or else the run and record ids, as null keys never match."""
    return F.expr(
        "coalesce('uuid ' || uuid, concat_ws(' ', 'record', run_id, record_id))"
    )
