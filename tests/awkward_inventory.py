"""Generate a low-cardinality test inventory with frequent ties, duplicates, nesting and cycles.

All names, scripts and malformed bytes are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lakeferry.functions import status
from tests.support import make_describe_rows, get_sample_inventory_dir

DATABASES = ["a", "a_b", "ops", "staging"]
TABLES = [
    "c",
    "b_c",
    "accounts",
    "run_history",
    "x-y",
    "größe",
    "t1",
    "t2",
    "v1",
    "v2",
    "v3",
]
NAMES = [(database, table) for database in DATABASES for table in TABLES]
COLUMNS = [
    "id",
    "Type",
    "Provider",
    "Location",
    "amount",
    "Note",
    "note",
    "day",
    "site",
]
PROVIDERS = [
    "delta",
    "Delta",
    "PARQUET",
    "org.apache.spark.sql.parquet",
    "x.spark.csv",
    "orc",
]
STORAGES = ["s3a://b", "dbfs:/mnt/b", "dbfs:/data", "", "plain"]
FOLDERS = ["t", "t", "t_old", "T", "_log", ".tmp", "", "größe"]
PARTITIONS = [
    "day=01",
    "day=",
    "site=a%2Fb%252F+%e9%",
    "site=__HIVE_DEFAULT_PARTITION__",
    "site=x=y",
    "site=höhe",
]
REASONS = [
    None,
    "",
    "None",
    "success",
    "unknown provider",
    "no 12 at  /x/1\t`y` 3.5\r\n\tat Step.run",
    "refused\ncause: createAtomicIfAbsent",
    "createatomicifabsent",
    "\U0001f4e6",
    "\uffee",
]
SCRIPT_SUFFIXES = [
    "",
    ";",
    " ;\t\r\n; x",
    "'a;\\'; b",
    '"q;\\";" ; `r;\\`; s',
    "'ends in \\",
    "`open; ",
]


class RandomValueGenerator(random.Random):
    """Seeded generator of random values and rows for the inventory tables."""

    def maybe(self, value, *alternatives):
        return value if self.random() < 0.8 else self.choice([None, *alternatives])

    def time(self) -> datetime:
        hours = self.choice([-200, -25, -1, 0, 0, 0, 1, 30])
        microseconds = self.choice([0, 0, 1, 999_999, 61_000_000])
        return datetime(2024, 4, 1) + timedelta(hours=hours, microseconds=microseconds)

    def location(self) -> str:
        segments = [self.choice(STORAGES), *self.choices(FOLDERS, k=self.randint(1, 3))]
        return "/".join(segments) + self.choice(["", "", "/", "//"])

    def logged_name(self) -> dict:
        name = self.choice([NAMES[0], self.choice(NAMES), self.choice(NAMES)])
        database, table = (self.maybe(part, part.title(), "None", "") for part in name)
        return {"db_name": database, "table_name": table}

    def definition(self, database: str, table: str, location: str | None) -> str:
        columns = ",\n".join(
            f"  `{name}` INT" for name in self.sample(COLUMNS, self.randint(1, 9))
        )
        clauses = [
            "USING parquet",
            "OPTIONS (\n  'sep' = ';')",
            "COMMENT 'CREATE TABLE x.y ( LOCATION \\'dbfs:/z\\'; TBLPROPERTIES ('",
            f"LOCATION '{location}'",
            "TBLPROPERTIES (\n  'k' = '$1\\\\')",
        ]
        qualified_name = self.choice(["", "spark_catalog."]) + f"{database}.`{table}`"
        sampled_clauses = [clause + "\n" for clause in clauses if self.random() < 0.7]
        return f"CREATE TABLE {qualified_name} (\n{columns})\n" + "".join(
            sampled_clauses
        )

    def view(self, database: str, table: str) -> str:
        views = [name for name in NAMES if name[1].startswith("v")]
        dependencies = self.choices(
            [*NAMES, *views, *views, ("gone", "t")], k=self.randint(0, 3)
        )
        from_clause = " natural Join\n ".join(".".join(name) for name in dependencies)
        query = f"SELECT valid_from a.c FROM {from_clause.title()}"
        return f"CREATE VIEW {database}.{table} (\n  id)\nAS {query}\n"

    def entry(self, entry_id: int) -> dict:
        name = ".".join(self.choice(NAMES))
        padded_name = f" {name.title()} "
        edge_case_names = (
            padded_name,
            f"{name}.more",
            ".t1",
            "a.",
            "loose",
            "",
            "gone.t",
            f"{name}\n",
        )
        location = self.maybe(self.location(), "", "/", "s3a://n/it's\\$1/s3a://m")
        full_name = self.maybe(name, *edge_case_names)
        return {"entry_id": entry_id, "full_name": full_name, "new_location": location}

    def described(self, database: str, table: str) -> list[dict]:
        details = {
            "Type": self.choice(["MANAGED", "EXTERNAL", "EXTERNAL", "VIEW"]),
            "Provider": self.choice(
                PROVIDERS[:2] if table.endswith("c") else PROVIDERS
            ),
            "Location": self.location(),
        }
        sampled_details = {
            label: value for label, value in details.items() if self.random() < 0.85
        }
        columns = self.sample(COLUMNS, self.randint(0, 9))
        partition_columns = self.choice([(), ("day",), ("site",), ("day", "site")])
        describe_rows = make_describe_rows(
            f"{database}.{table}", columns, partition_columns, **sampled_details
        )
        if sampled_details:
            describe_rows.append(
                {**describe_rows[-1], "line_no": 99, "data_type": "said twice"}
            )
        return describe_rows

    def outcome(self, status_codes=(2, 3)) -> dict:
        status_code = self.choice(status_codes)
        return {
            **self.logged_name(),
            "status": self.maybe(status.NAMES.get(status_code)) or "migrated",
            "status_code": status_code,
            "reason": self.choice(REASONS),
            "logged_at": self.time(),
        }

    def record(self) -> dict:
        row = self.outcome([-1, -1, 0, 1, 1, 2, 2, 3, 3, 9])
        location = self.location()
        name = self.maybe(
            (row["db_name"] or "a", row["table_name"] or "c")
        ) or self.choice(NAMES)
        script = self.definition(*name, location).replace(
            "TABLE", "TABLE IF NOT EXISTS", 1
        )
        script = (
            f"CREATE SCHEMA IF NOT EXISTS a;\n{script}{self.choice(SCRIPT_SUFFIXES)}"
        )
        return {
            **row,
            "ddl": self.maybe(
                script, "None", "", script[: self.randrange(len(script))]
            ),
            "target_location": self.maybe(location, "None", "", "s3a://b/t"),
            "table_provider": self.maybe(self.choice(PROVIDERS), "None"),
        }

    def listed_path(self) -> str:
        partitions = sorted(self.choices(PARTITIONS, k=self.randint(0, 2)))
        file_name = self.choice(["f1", "f2", "a=b", "_SUCCESS", ".crc", "倉庫"])
        return (
            self.maybe("/".join([self.location().rstrip("/"), *partitions, file_name]))
            or file_name
        )

    def tree(self, prefix: str, rows: int) -> list[dict]:
        roots = [
            "/apps",
            "/apps-dev",
            "/apps-old",
            "/FileStore/_x",
            "/dbfs/FileStore",
            "/dbfs",
        ]
        names = [".a.crc", "_b", "c d#%41:ü[1]", "e.gz", "hollow"]
        paths = {
            f"{prefix}{self.choice(roots)}/{self.choice(names)}"
            for _ in range(rows // 8)
        }
        bodies = [None, b"", b"ab", b"ab", b"ac", b"\x00\xff\n"]
        return [
            (
                {"file_path": path, "is_folder": True}
                if path.endswith("hollow")
                else {
                    "file_path": path,
                    "is_folder": False,
                    "body": self.choice(bodies),
                }
            )
            for path in sorted(paths)
        ]

    def dump(self, dump_id: int) -> dict:
        names = self.choices([*NAMES, ("Gone", "T")], k=self.randint(0, 3))
        ddl = ";\n".join(self.definition(*name, self.location()) for name in names)
        ddl = ddl.replace(
            *self.choice([("\n", "\r\n"), ("LOCATION ", "location  "), ("", "")])
        )
        folder = self.choice(["", "/.old", "/_x/y"])
        prefix = self.choice(["", "", "", ".", "_"])
        suffixes = [b"", b"", b"", b"\xed\xa0\x80", b"LOCATION 'dbfs:/open"]
        body = ddl.encode() + self.choice(suffixes)
        return {"file_path": f"{folder}/{prefix}{dump_id}.sql", "body": body}


def write(folder: Path, rows: int, seed: int = 0) -> None:
    """Write the inventory using the sample tables' schemas; ``rows=0`` writes empty tables."""
    rng = RandomValueGenerator(seed)
    names = NAMES[:rows]
    tables = {
        "manifest_entries": [rng.entry(entry_id) for entry_id in range(rows // 4)],
        "catalog_ddls": [
            {
                "db_name": database,
                "table_name": table,
                "ddl": (
                    rng.view(database, table)
                    if table.startswith("v")
                    else rng.maybe(rng.definition(database, table, rng.location()))
                ),
            }
            for database, table in names
        ],
        "describe_rows": [row for name in names for row in rng.described(*name)],
        "warehouse_listing": [
            {
                "file_path": path,
                "size_bytes": rng.choice([0, 5, (1 << 20) - 1, 1 << 20, 1 << 40]),
                "modified_at": rng.maybe(rng.time()),
            }
            for path in sorted({rng.listed_path() for _ in range(4 * rows)})
        ],
        "tracking_log": [
            row for _ in range(rows) for row in [rng.record()] * rng.randint(1, 2)
        ],
        "bootstrap_outcomes": [rng.outcome() for _ in range(rows // 2)],
        "source_files": rng.tree("", rows),
        "staged_files": rng.tree("/dbfs_migration", rows),
        "ddl_dumps": [rng.dump(dump_id) for dump_id in range(rows // 6)],
    }
    sample_dir = Path(get_sample_inventory_dir("sf0.001"))
    live_rows = pq.read_table(sample_dir / "live_rows.parquet").to_pylist()
    required_columns = ("row_id", "db_name", "table_name")
    tables["live_rows"] = [
        {
            name: value if name in required_columns else rng.maybe(value)
            for name, value in row.items()
        }
        for row in rng.choices(live_rows, k=rows)
    ] * 2
    for name, records in tables.items():
        rng.shuffle(records)
        schema = pq.read_schema(sample_dir / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
