"""Generate small input tables dominated by edge cases. All values, including malformed ones, are synthetic."""

import json
import random
from datetime import date, timedelta

from tests.support import server_uuid, utc

INSTALL_TIMES = (
    "10/26/17 12:10:44 PM CEST",
    "10/26/17 12:10:44 AM utc",
    "01/05/26 12:30:00 AM CET",
    "01/04/26 11:30:00 PM GMT",
    "01/05/26 12:00:00 AM UTC",
    "01/05/26 12:30:01 AM UTC",
    "03/08/26 02:30:00 AM EST",
    "02/29/00 11:59:59 PM EDT",
    "1/2/69 1:2:3 pm BST",
    "01/01/69 12:00:00 AM CEST",
    "12/31/68 11:59:59 PM EST",
    "12/12/12  12:12:12  pM  CET",
    "12/12/12  1:12:12  Am Cet",
    "02/29/25 01:00:00 AM UTC",
    "13/01/20 01:00:00 AM UTC",
    "00/01/20 01:00:00 AM UTC",
    "01/01/20 00:10:00 AM UTC",
    "01/01/20 13:10:00 PM UTC",
    "01/01/20 01:60:00 PM UTC",
    "01/01/20 01:10:60 PM UTC",
    "01/01/2020 01:10:00 PM UTC",
    "01/01/20 01:10:00 PM EET",
    "01/01/20 01:10:00 PM EſT",
    "01/01/20 01:10:00 AM PM",
    "01/01/20 01:10:00 AM +12:00",
    "01/01/20 01:10:00 PM UTC\n",
    "01/01/20 01:10:00 PM UTC ",
    "01/01/20 01:10:00 PM ",
    "01/01/20 01:10:00 PM",
    "01/01/20\t01:10:00 PM UTC",
    " 01/01/20 01:10:00 PM UTC",
    "١/01/20 01:10:00 PM UTC",
    "1700000000",
    " ",
    "",
    None,
)
VERSIONS = (
    "3.0.9",
    "3.0.10",
    "3.0.09",
    "3.0",
    "3.0a",
    "3.0.B",
    "3_0",
    "0",
    "",
    "9" * 30,
    "1" + "0" * 120,
    "None",
    None,
)
RELEASES = ("1", "1", "10", "2.os9", "0_1", None)
ARCHES = ("x86_64", "x86_64", "x86_64", "noarch", "None", None)
COMMON_NAMES = ("libvexcrypt", "base", "Base", "édit")
OTHER_NAMES = (
    "",
    " ",
    "None",
    "base_3",
    "n" * 256,
    "\U0001f4e6",
    "～",
    None,
    *(f"tool{n}" for n in range(14)),
)
OWNERS = (
    "ops",
    "ops",
    "ops",
    "Ops",
    'ops, "run"',
    "",
    "\U0001f600" * 100,
    "o" * 101,
    None,
)
LEVELS = ("prod", "prod", " PROD ", "prod\t", "test", "Acc", "dev", "l" * 21, None)
PEOPLE = ("ana", "ana", "Ana", "bo", "cy", "di", "éva", "-", "", None)
STATES = (
    "merged",
    "merged",
    "merged",
    "closed",
    "opened",
    "opened",
    "locked",
    "Merged",
    "all",
    None,
)
TITLES = (
    "Fix it",
    'Say "hi", twice',
    "a\\b\\",
    "two\nlines",
    "cr\r\nlf",
    " padded ",
    "日本 \U0001f680",
    "t" * 80,
    "",
    None,
)
PATHS = (
    "a/b",
    "A/B",
    "a_b",
    "a/b_1",
    "a:b_2",
    "a/b/c/d",
    "/lead//double/",
    "solo",
    "12",
    "[?]",
    *(f"one-namespace-that-is-far-too-long/app{n}" for n in range(13)),
    "one-namespace-that-is-far-too/3",
    "one-namespace-that-is-far-to/10",
    "solo",
)
MALFORMED_BODIES = (
    None,
    "",
    " ",
    "null",
    "{}",
    '{"message": "denied"}',
    "<html></html>",
    '[{"uuid": "a"',
    "[1]",
    "[{}, null]",
)
MALFORMED_BODIES += ("[] []", '[{}], "x": 1', "[{'uuid': 'a'}]", '["{}"]', "[[{}]]")


def generate_edge_case_tables(seed):
    """Return generated rows keyed by table name. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    records = _generate_snapshot_records(rng)
    fetches, approval_responses = _generate_merge_requests(rng)
    return {
        "snapshot_runs": _generate_runs(),
        "server_snapshots": records,
        "landed_files": _generate_landed_files(rng, records, fetches),
        "drift_exports": _generate_drift_exports(rng),
        **_generate_stored_inventory(rng),
        "projects": [(n, path, n % 9 != 8) for n, path in enumerate(PATHS, 1)],
        "project_requests": _generate_project_requests(rng),
        "merge_requests": fetches,
        "mr_approvals": approval_responses,
        "advisories": _generate_advisories(rng),
    }


def _generate_advisories(rng):
    """Generate advisories whose version bounds may be open, equal or swapped.

    Publication dates may be null, or fall on or after the last snapshot date.
    """
    publish_dates = (
        None,
        date(2020, 1, 1),
        date(2020, 1, 1),
        date(2025, 12, 31),
        date(2026, 3, 31),
        date(2026, 4, 1),
    )
    column_choices = (
        (*COMMON_NAMES, "tool1", "nowhere"),
        publish_dates,
        ("high", "High", None),
        VERSIONS,
        VERSIONS,
    )
    return [(n, *map(rng.choice, column_choices)) for n in range(80)]


def _generate_runs():
    """Generate snapshot runs.

    Run 4 is exactly 90 days old, run 7 arrives late, run 8 is empty, and the latest snapshot date recurs.
    """
    runs = {
        1: ("2025-08-01", "2025-08-01T02:00"),
        2: ("2025-12-31", "2025-12-31T03:59:59.999999"),
        4: ("2025-12-31", "2025-12-31T04:00"),
        6: ("2026-03-31", "2026-03-27T02:00"),
        7: ("2026-02-28", "2026-03-28T02:00"),
        8: ("2026-03-29", "2026-03-29T02:00"),
        9: ("2026-03-26", "2026-03-29T02:00"),
        11: ("2026-03-31", "2026-03-31T02:00"),
        12: ("2026-03-31", "2026-03-31T04:00"),
    }
    return [
        (run_id, date.fromisoformat(day), utc(start))
        for run_id, (day, start) in runs.items()
    ]


def _generate_package_entry(rng, name):
    well_formed = rng.random() < 0.6
    return {
        "name": name,
        "version": rng.choice(VERSIONS[:2] if well_formed else VERSIONS),
        "release": rng.choice(RELEASES),
        "arch": rng.choice(ARCHES),
        "installtime": rng.choice(INSTALL_TIMES[:11] if well_formed else INSTALL_TIMES),
    }


def _generate_server(rng, uuid):
    names = [name for name in COMMON_NAMES if rng.random() < 0.95] + rng.choices(
        COMMON_NAMES + OTHER_NAMES, k=3
    )
    return {
        "uuid": uuid,
        "naam": rng.choice(
            [f"host{rng.randrange(150)}"] * 8 + ["HOST1", "h" * 256, "", None]
        ),
        "name": rng.choice([None] * 6 + ["", "host2"]),
        "server_group": rng.choice(["web"] * 6 + ["db", "Web", None]),
        "email": rng.choice(["ops@example.test", None]),
        "owner": rng.choice(OWNERS),
        "sl": rng.choice(LEVELS),
        "managed": rng.choice([True, False, None]),
        "extra_packages": [_generate_package_entry(rng, name) for name in names],
    }


def _generate_snapshot_records(rng):
    """Generate snapshot records. Run 5 is missing from the runs table, and record IDs do not follow run order."""
    uuids = [server_uuid(n) for n in range(44)] + [server_uuid(0)] * 12
    uuids += [
        server_uuid(1).upper(),
        server_uuid(2) + "\n",
        "",
        "None",
        "not-a-uuid",
        None,
        None,
        None,
    ]
    servers = [_generate_server(rng, uuid) for uuid in uuids]
    records = []
    colliding_packages = [
        dict(_generate_package_entry(rng, name), version=version, release="1", arch="a")
        for name, version in (("a_b", "c"), ("a", "b_c"))
    ]
    for run_id in (1, 2, 4, 5, 6, 7, 9, 11, 12):
        for server in servers:
            packages = list(server["extra_packages"])
            if rng.random() < 0.5:
                packages[rng.randrange(len(packages))] = _generate_package_entry(
                    rng, rng.choice(packages)["name"]
                )
            server["extra_packages"] = packages
            if rng.random() < 0.15:
                field = rng.choice(["naam", "owner", "sl", "managed", "extra_packages"])
                server[field] = _generate_server(rng, None)[field]
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2])):
                variants = [
                    None,
                    [],
                    packages[::-1],
                    packages + packages[:1],
                    packages + [None],
                    packages + colliding_packages,
                ]
                records.append(
                    {
                        **server,
                        "run_id": run_id,
                        "extra_packages": rng.choice(variants + [packages] * 24),
                    }
                )
    rng.shuffle(records)
    return [{**record, "record_id": 3 * index} for index, record in enumerate(records)]


def _generate_stored_inventory(rng):
    """Generate the stored inventory tables.

    Includes package versions without a package name, and orphaned links to unknown servers and package versions.
    """
    servers = [
        {
            "server_id": server_uuid(n),
            "hostname": f"old{n}",
            "owner": rng.choice(OWNERS),
            "inventory_status": rng.choice(
                ["ACTIVE", "ACTIVE", "MISSING", "DECOMMISSIONED"]
            ),
            "last_seen": rng.choice([None, utc("2025-01-01T00:00")]),
            "last_inventory_run": rng.choice([None, 0, 1, 12]),
        }
        for n in range(30, 66)
    ]
    packages = [
        (3 * n + 1, name)
        for n, name in enumerate(("libvexcrypt", "base", "unused", ""))
    ]
    builds = [
        (package_id, version, "1", "x86_64")
        for package_id in (1, 4, 7, 10, 900)
        for version in VERSIONS[:3]
    ]
    versions = [(2 * n + 1, *build) for n, build in enumerate(builds)]
    version_ids = [row[0] for row in versions] + list(range(30, 1100, 97))
    links = [
        (server_uuid(n), version_id, rng.choice([None, utc("2024-03-10T02:30")]))
        for n in range(28, 70)
        for version_id in rng.sample(version_ids, rng.randrange(7))
    ]
    return {
        "db_servers": servers,
        "db_packages": packages,
        "db_package_versions": versions,
        "db_server_packages": links,
    }


def _generate_drift_exports(rng):
    def make_version_bucket():
        return rng.choice(
            [None]
            + [
                {
                    "key": rng.choice(VERSIONS),
                    "doc_count": rng.choice([0, 1, 1, 3, 7, None]),
                }
            ]
            * 6
        )

    def make_package_bucket():
        versions = rng.choice(
            [None, {"buckets": None}]
            + [{"buckets": [make_version_bucket() for _ in range(rng.randrange(4))]}]
            * 6
        )
        doc_count = rng.choice([0, None, 3, 32, 800, 4000, 20000])
        return rng.choice(
            [None]
            + [
                {
                    "key": rng.choice(TITLES),
                    "doc_count": doc_count,
                    "versions": versions,
                }
            ]
            * 9
        )

    bucket_lists = [
        None,
        [],
        *([make_package_bucket() for _ in range(25)] for _ in range(5)),
    ]
    return [
        (export_id, utc("2026-01-01T00:00:00.000001"), buckets)
        for export_id, buckets in enumerate(bucket_lists)
    ]


def _generate_project_requests(rng):
    project_refs = [
        *PATHS,
        *map(str, range(0, len(PATHS) + 3, 2)),
        "007",
        "nowhere/at-all",
        "a/b",
        "",
    ]
    rng.shuffle(project_refs)
    padded = [
        rng.choice(["", " ", "\t", " "]) + ref + rng.choice(["", "\n", "  "])
        for ref in project_refs
    ]
    values = [
        ",".join(padded[start : start + 4]) for start in range(0, len(padded), 4)
    ] + ["", " , ,"]
    return list(zip(rng.sample(range(100), len(values)), values, strict=True))


def _generate_iso_timestamp(rng, timestamp):
    text = f"{timestamp:%Y-%m-%dT%H:%M:%S}"
    edge_cases = [
        None,
        "",
        "soon",
        "2025-02-30T10:00:00Z",
        "2025-1-05T10:00:00Z",
        "0000-01-01T00:00:00Z",
        text,
        text[:10],
    ]
    edge_cases += [
        text + ".1234567Z",
        text[:10] + "T24:00:00Z",
        "2025-12-31T23:59:59-08:00",
        "2025-01-01T00:00:00+09:00",
    ]
    return (
        rng.choice(edge_cases)
        if rng.random() < 0.2
        else text + rng.choice(["Z", ".5Z", ".123456+02:00", "-05:30"])
    )


def _generate_merge_requests(rng):
    def make_user():
        return rng.choice([None] + [{"username": rng.choice(PEOPLE)}] * 9)

    fetches, responses = [], []
    for iid in range(1, 260):
        key = {
            "project_id": rng.choice([1] * 8 + [2, 3, 6, 7, 8, 9, 11, 12, 23, 26, 404]),
            "iid": iid % 200,
        }
        created_at = utc("2024-11-20T00:00") + timedelta(minutes=rng.randrange(680_000))
        for week in range(rng.randint(1, 4)):
            fetched_at = utc("2026-03-01T23:52") + timedelta(
                days=7 * week, microseconds=iid
            )
            event_times = [
                created_at + timedelta(hours=rng.randrange(-50, 2000)) for _ in range(2)
            ]
            timestamps = dict(
                zip(
                    ("created_at", "merged_at", "updated_at"),
                    (created_at, *event_times),
                    strict=True,
                )
            )
            fetch = {
                **key,
                "fetched_at": fetched_at,
                **{
                    name: _generate_iso_timestamp(rng, ts)
                    for name, ts in timestamps.items()
                },
            }
            fetch |= {
                "title": rng.choice(TITLES),
                "state": rng.choice(STATES),
                "author": make_user(),
                "merged_by": make_user(),
            }
            fetches += [
                fetch | {"web_url": rng.choice([None, f"https://example.test/{iid}"])}
            ] * rng.choice([1, 1, 3])
            for delay in rng.sample(
                [-0.000001, 0, 5, 500, 600, 600.000001, 90_000], rng.randrange(3)
            ):
                approvers = [
                    rng.choice([None] + [{"user": make_user()}] * 9)
                    for _ in range(rng.randrange(4))
                ]
                approved_by = rng.choice([None] + [approvers] * 9)
                response = {
                    **key,
                    "fetched_at": fetched_at + timedelta(seconds=delay),
                    "approved_by": approved_by,
                }
                responses += [response] * rng.choice([1, 1, 2])
    responses.append(
        {
            "project_id": 77,
            "iid": 1,
            "fetched_at": utc("2026-01-01T00:00"),
            "approved_by": [{"user": make_user()}],
        }
    )
    first_per_key = {}
    responses = [
        first_per_key.setdefault(
            (row["project_id"], row["iid"], row["fetched_at"]), row
        )
        for row in responses
    ]
    return rng.sample(fetches, len(fetches)), rng.sample(responses, len(responses))


def _generate_landed_files(rng, records, fetches):
    def drop_random_keys(payload):
        return payload and {
            key: value for key, value in payload.items() if rng.random() < 0.93
        }

    def make_server_payload():
        payload = dict(rng.choice(records), rack={"row": [1]}, UUID="ignored")
        packages = payload["extra_packages"]
        payload |= {
            "group": payload.pop("server_group"),
            "extra_packages": packages and list(map(drop_random_keys, packages)),
        }
        payload |= {
            "managed": rng.choice(
                [True, False, None, "true", "false", "TRUE", "yes", 1]
            )
        }
        return drop_random_keys(payload | {"sl": rng.choice([payload["sl"], 3])})

    def make_mr_payload():
        payload = {
            key: value
            for key, value in rng.choice(fetches[:25]).items()
            if key != "fetched_at"
        }
        return drop_random_keys(
            payload
            | {
                "iid": rng.choice(
                    [payload["iid"]] * 12 + ["7", 7.0, 2**63, -5, True, None]
                )
            }
        )

    files = []
    for feed, make_payload in (
        ("inventory", make_server_payload),
        ("mr_page", make_mr_payload),
    ):
        documents = [
            [make_payload() for _ in range(size)] for size in (0, 1, 2, 5, 9, 14, 20)
        ]
        bodies = [
            json.dumps(
                doc, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
            )
            for doc in documents
        ]
        files += [
            (feed, body)
            for body in (*bodies, bodies[-1], " [ ]\r\n", "[{}]", *MALFORMED_BODIES)
        ]
    rng.shuffle(files)
    return [
        (n, feed, f"{feed}/file.json", utc("2026-04-01T00:00"), body)
        for n, (feed, body) in enumerate(files, -2)
    ]
