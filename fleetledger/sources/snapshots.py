"""Read and write fleet snapshots as JSON: server objects, each with a list of installed packages.

Snapshots arrive as JSON arrays or JSON Lines. Both formats use the same parsing rules, and in both the
number of tasks per file scales with file size.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.filesystem import HadoopFolder
from fleetledger.functions.json_text import parse_array_lenient
from fleetledger.operators.joins import lookup
from fleetledger.operators.ordered import sort_groups
from fleetledger.scratch import materialize, materialize_with_metrics
from fleetledger.sinks.files import (
    estimate_task_count,
    make_text_writer,
    write_json_lines,
)
from fleetledger.sources.json_arrays import ArrayLimits, scan_arrays
from fleetledger.sources.json_files import (
    FILE_COLUMNS,
    Scan,
    wrap_lines_as_arrays,
    get_scan_file_paths,
    parse_arrays,
    split_rejects,
)

# JSON key of a server's package list, and the camelCase variant that some agents use.
LIST_KEYS = PACKAGES_KEY, OTHER_PACKAGES_KEY = "extra_packages", "extraPackages"
ENTRY_KEYS = ("name", "version", "release", "arch", "installtime")
_TEXT_KEYS = ("uuid", "naam", "name", "group", "email", "owner", "sl")
_RECORD = ("record_id", "run_id", *schemas.SERVER, "name", "extra_packages")

# File names in a snapshot directory: the run manifest, and the pattern for JSON Lines files. The last
# alternative matches the part files produced by Spark's JSON writer.
RUN_FILE = "run.manifest"
_LINES = r"(\.jsonl|\.ndjson|(\A|/)part-[0-9]{5,}-[-0-9a-f]{36}[-.]c[0-9]{3,}\.json)(\.gz|\.bz2)?\z"
_NO_ARRAY = rf"{_LINES}|{RUN_FILE}\z"

# Malformed JSON cannot be parsed, so estimate losses by counting a key that every server or package entry has.
_LOST = {"lost_servers": '"uuid" *:', "lost_entries": '"version" *:'}

# Spark pads part file numbers to five digits, so names sort correctly only up to this many files.
_FILES_THAT_SORT_BY_NAME = 100_000

# Landed JSON is gzipped and therefore not splittable, so cap each file at a size that suits one task.
_RECORDS_PER_FILE = 50_000
_COMPRESSED = {"compression": "gzip", "zlib.compress.level": "FOUR"}


def write_runs_as_json_lines(records: DataFrame, path: str) -> None:
    """Write snapshot records as compressed JSON Lines, partitioned into ``run_id=<id>`` directories."""
    renamed_df = records.withColumnRenamed("server_group", "group")
    write_json_lines(
        renamed_df,
        path,
        folder_per="run_id",
        maxRecordsPerFile=_RECORDS_PER_FILE,
        **_COMPRESSED,
    )


def write_runs_as_agent_files(
    records: DataFrame, path: str, files_per_run: int
) -> None:
    """Like :func:`write_runs_as_json_lines`, but in the agent format, where file and line order imply the record IDs.

    An average-sized run is written to at least ``files_per_run`` files.
    """
    sort_keys, (record_count, run_count) = ("run_id", "record_id"), records.agg(
        F.count("*"), F.count_distinct("run_id")
    ).first()
    target_partitions = max(
        files_per_run * run_count,
        estimate_task_count(records, record_count, _RECORDS_PER_FILE),
    )
    renamed_df = records.withColumnsRenamed(
        {"server_group": "group", PACKAGES_KEY: OTHER_PACKAGES_KEY}
    )
    # Serialize to JSON before the shuffle, where text compresses better than nested rows.
    lines_df = renamed_df.select(
        *sort_keys,
        F.to_json(
            F.struct(*renamed_df.drop(*sort_keys).columns),
            {"ignoreNullFields": "false"},
        ),
    )
    partitioned_df = lines_df.toDF(*sort_keys, "text").repartitionByRange(
        min(target_partitions, _FILES_THAT_SORT_BY_NAME), *sort_keys
    )
    make_text_writer(
        partitioned_df.sortWithinPartitions(*sort_keys).drop("record_id"), "run_id"
    ).options(**_COMPRESSED).text(path)
    HadoopFolder(records.sparkSession, path).change_suffix(
        ".txt.gz", ".jsonl.gz", within="run_id=*"
    )


def get_run_folder_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return each run's folder size by run ID. A size change since the last read indicates late-arriving records."""
    landing_folder = HadoopFolder(spark, path)
    run_folders = [
        name for name in landing_folder.subfolders(".") if name.startswith("./run_id=")
    ]
    return {
        name.partition("=")[2]: landing_folder.size_in_bytes(name)
        for name in run_folders
    }


def scan_runs(
    spark: SparkSession, path: str, after: int | None = None, also: Collection[int] = ()
) -> Scan:
    """Read records in the layout written by :func:`write_runs_as_json_lines`.

    If ``after`` is given, only runs with a greater ID and runs listed in ``also`` are read.
    """
    lines_df = spark.read.schema("body string").text(path)
    if "run_id" not in lines_df.columns and not lines_df.isEmpty():
        raise ValueError(f"the files of {path} are not in run_id=N folders")
    lines_df = lines_df.withColumn(
        "run_id",
        (F.col("run_id") if "run_id" in lines_df.columns else F.lit(None)).cast("long"),
    )
    if after is not None:
        lines_df = lines_df.where(
            (F.col("run_id") > after) | F.col("run_id").isin(*also)
        )
    parsed_df = parse_files(
        wrap_lines_as_arrays(lines_df),
        LIST_KEYS,
        ["run_id", "file_path"],
        ids=["record_id"],
    )
    valid_df, rejects_df = split_rejects(parsed_df, ["run_id", "file_path"])
    return Scan(valid_df.select(*_RECORD), with_lost_counts(rejects_df))


def scan_snapshot(
    spark: SparkSession, paths: str | list[str], run_id: int | DataFrame
) -> Scan:
    """Read files or directories as the records of ``run_id``.

    ``run_id`` may also be a DataFrame of (run_id, file_path), in which case only those files are read. ``.jsonl``,
    ``.ndjson`` and Spark part files contain one server per line; all others contain an array of servers. Records are
    numbered within each run by file path and position in the file, which determines precedence for duplicate keys.
    """
    text_df = spark.read.schema("body string").text(paths, recursiveFileLookup=True)
    source_columns = ["run_id", "file_path"]
    files_df = (
        run_id
        if isinstance(run_id, DataFrame)
        else get_scan_file_paths(text_df).withColumn("run_id", F.lit(run_id))
    )
    files_df = files_df.select(F.col("run_id").cast("long"), "file_path")

    lines_df = lookup(
        wrap_lines_as_arrays(text_df.where(F.col("_metadata.file_name").rlike(_LINES))),
        files_df,
        ["file_path"],
    )
    servers_df, rejects_df = split_rejects(
        parse_files(lines_df, LIST_KEYS, [*source_columns, "line"]), source_columns
    )
    positioned_df = servers_df.select("*", "line.split", "line.row").drop("line")
    rejects_df = with_lost_counts(rejects_df)
    array_files_df = files_df.where(~F.col("file_path").rlike(_NO_ARRAY))
    if not array_files_df.isEmpty():
        # Array elements already have file-level positions, so treat each file as one split with a line per server.
        array_scan = _scan_arrays(paths, array_files_df)
        array_lines_df = array_scan.rows.withColumns(
            {"split": F.lit(0), "row": F.col("position"), "position": F.lit(1)}
        )
        positioned_df = positioned_df.unionByName(array_lines_df)
        rejects_df = rejects_df.unionByName(array_scan.rejects)
    return Scan(_assign_record_ids(positioned_df), rejects_df)


def scan_array_files(
    spark: SparkSession, paths: str | list[str], limits: ArrayLimits = ArrayLimits()
) -> Scan:
    """Read servers, with their ``file_path`` and ``position``, from array files of any size. Invalid files are rejected."""
    files_df = get_scan_file_paths(
        spark.read.schema("body string").text(paths, recursiveFileLookup=True)
    )
    return _scan_arrays(
        paths, files_df.where(~F.col("file_path").rlike(_NO_ARRAY)), limits
    )


def with_lost_counts(rejects: DataFrame) -> DataFrame:
    """Add ``lost_servers`` and ``lost_entries``, estimated from each reject's ``text``, unless already present."""
    return rejects.withColumns(
        {
            name: count
            for name, count in _lost_count_columns().items()
            if name not in rejects.columns
        }
    )


def scan_files(files: DataFrame) -> Scan:
    """Parse ``files`` with :func:`parse_files` and split the result into servers and malformed files."""
    return split_rejects(parse_files(files))


def parse_files(
    files: DataFrame,
    list_keys: Sequence[str] = (PACKAGES_KEY,),
    keep: Sequence[str] = FILE_COLUMNS,
    ids: Sequence[str] = (),
) -> DataFrame:
    """Parse ``files`` (``keep``, body) into one row per server, with its ``position``.

    A file that is not a single JSON array of objects produces one row with a ``reason``, as does a server
    missing one of the integer ``ids`` fields. In a valid file every value is first read as a string, so a
    type mismatch affects only that value.
    """
    string_fields = ", ".join(
        f"`{key}`: string" for key in (*ids, *_TEXT_KEYS, "managed", *list_keys)
    )
    server = F.col("object")
    entries = parse_array_lenient(
        F.coalesce(*(server[key] for key in list_keys)), schemas.PACKAGE_ENTRY
    )
    columns = [
        *(server[key].try_cast("long").alias(key) for key in ids),
        *(
            server[key].alias("server_group" if key == "group" else key)
            for key in _TEXT_KEYS
        ),
        F.when(
            server["managed"].isin("true", "false"), server["managed"] == "true"
        ).alias("managed"),
        F.transform(entries, _coalesce_entry).alias("extra_packages"),
    ]
    return parse_arrays(files, string_fields, columns, ids, keep)


def _assign_record_ids(servers: DataFrame) -> DataFrame:
    """Number each run's materialized servers from 1, ordered by ``file_path``, ``split``, ``row`` and ``position``.

    In splits with exactly one server per row, IDs are the row number plus a per-split offset, which avoids a
    shuffle. Only the remaining splits, such as those with a dropped line, need a sort.
    """
    split_keys = ["file_path", "split"]
    split_stats_df = servers.groupBy("run_id", *split_keys).agg(
        F.count("*").alias("servers"),
        F.min("row").alias("first_row"),
        F.expr(
            "max(position) = 1 AND max(`row`) - min(`row`) + 1 = count(*) AS regular"
        ),
    )
    running_totals_df = (
        sort_groups(materialize(split_stats_df), ["run_id"], split_keys)
        .with_running_total("through", F.col("servers"))
        .rows()
    )
    offsets_df = running_totals_df.selectExpr(
        *split_keys, "first_row", "regular", "through - servers AS before"
    )
    offsets_df, metrics = materialize_with_metrics(
        offsets_df, irregular=F.count_if(~F.col("regular"))
    )
    joined_df = lookup(servers, F.broadcast(offsets_df), split_keys, "left")

    def to_records(df: DataFrame, index_in_split: Column) -> DataFrame:
        return df.withColumn("record_id", F.col("before") + index_in_split).select(
            *_RECORD
        )

    row_index = F.col("row") - F.col("first_row") + 1
    if not metrics["irregular"]:
        return to_records(joined_df, row_index)
    sorted_index = F.row_number().over(
        Window.partitionBy(*split_keys).orderBy("row", "position")
    )
    return to_records(joined_df.where("regular"), row_index).union(
        materialize(to_records(joined_df.where("NOT regular"), sorted_index))
    )


def _scan_arrays(
    paths: str | list[str], files: DataFrame, limits: ArrayLimits = ArrayLimits()
) -> Scan:
    def parse_chunks(chunks_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        return parse_files(chunks_df, LIST_KEYS, keep)

    return scan_arrays(
        paths, files, parse_chunks, _NO_ARRAY, _lost_count_columns(), limits
    )


def _lost_count_columns() -> dict[str, Column]:
    return {
        name: F.regexp_count("text", F.lit(pattern)).cast("long")
        for name, pattern in _LOST.items()
    }


def _coalesce_entry(entry: Column) -> Column:
    """Return the entry, or a struct of null fields if the entry is null."""
    return F.struct(*(entry[key].alias(key) for key in ENTRY_KEYS))
