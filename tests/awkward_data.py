"""A small synthetic test dataset that is far dirtier than real data.

The log is skewed, with a third of its rows belonging to one incident. The data also has tied
timestamps, inconsistent timestamps within snapshots, exact and near duplicates, frequent nulls
and malformed JSON.
"""

import json
import random
from datetime import datetime, timedelta

from kerbline import schemas
from kerbline.clock import to_utc
from kerbline.sources.dataset import SCHEMAS
from tests.support import write_parquet

_RUN_DAYS = [
    "01-14",
    "01-15",
    "01-16",
    "02-01",
    "02-11",
    "02-13",
    "02-14",
    "02-15",
    "02-28",
]
_PLACES = [
    "Mill Road and Ash Way",
    "\xa0Mill Road and Ash Way\t",
    "ASH  WAY near Quay",
    " ",
]
_DESCRIPTIONS = [
    "Crash.",
    "Crash.",
    "CRASH.",
    "Ice.\nSlow",
    "",
    'Say "when" \U0001f6a7',
]
_QUADRANTS = ["NW", "NW", "nw", "SE", " NE ", "XX", ""]


def write_dataset(output_dir, seed=0):
    for name, rows in _DatasetGenerator(seed).tables().items():
        write_parquet(f"{output_dir}/{name}.parquet", SCHEMAS[name], rows)


def write_empty_dataset(output_dir):
    for name, schema in SCHEMAS.items():
        write_parquet(f"{output_dir}/{name}.parquet", schema, [])


def log_rows(seed=0):
    return _DatasetGenerator(seed).log()


class _DatasetGenerator(random.Random):
    def __init__(self, seed):
        super().__init__(seed)
        self.days = [to_utc(f"2026-{day}") for day in _RUN_DAYS]
        self.versions = iter(self.sample(range(10_000), 10_000))
        self.runs = [self.run(day) for day in self.days for _ in range(2)]

    def maybe(self, value, null_rate=0.12):
        return None if self.random() < null_rate else value

    def moment(self):
        return self.choice(self.days) + timedelta(
            hours=self.choice([-12, -1, 0, 0, 0.5, 12])
        )

    def run(self, day):
        started_at = day + timedelta(minutes=self.choice([0, 0, 10]))
        run_kind = self.choice(
            [("daily", "incremental")] * 3 + [("monthly", "backfill")]
        )
        run_id = f"{self.randrange(10**6):06d}_{run_kind[0]}"
        return dict(
            zip(schemas.SNAPSHOT_COLUMNS, (run_id, started_at, *run_kind), strict=True)
        )

    def incident_id(self):
        return (
            "HOT" if self.random() < 1 / 3 else self.choice(["", *map(str, range(70))])
        )

    def record(self, incident_id=None):
        start_ts = self.choice(self.days[2:5]) + timedelta(
            minutes=15 * self.randrange(-12, 12)
        )
        fields = {
            "incident_info": self.choice(_PLACES),
            "description": self.choice(_DESCRIPTIONS),
            "start_ts": start_ts,
            "modified_ts": start_ts
            + timedelta(minutes=self.choice([-5, 0, 0.51, 15, 60, 1500])),
            "quadrant": self.choice(_QUADRANTS),
            "longitude": self.choice(
                [-31.0, -31.0005, -31.002] * 4 + [-0.0004, float("inf")]
            ),
            "latitude": self.choice(
                [46.0, 46.0005, 46.004] * 4 + [0.0, 999.0, float("nan")]
            ),
            "count": self.choice([1, 1, 2, -1]),
            "source_row_id": self.choice(["", *(f"row-{n}" for n in range(1500))]),
            "source_created_at": start_ts,
            "source_updated_at": self.maybe(self.moment()),
        }
        return {
            "incident_id": self.incident_id() if incident_id is None else incident_id,
            "source_version": f"v{next(self.versions)}",
            **{name: self.maybe(value) for name, value in fields.items()},
        }

    def log(self):
        rows = [self.choice(self.runs[1:]) | self.record() for _ in range(400)]
        for row in self.sample(rows, 8):
            row["snapshot_ts"] -= timedelta(days=self.choice([1, 4]))
        near_duplicates = [
            row | {self.choice(schemas.BUSINESS_COLUMNS): None} for row in rows[::20]
        ]
        return rows + self.sample(rows, 20) + near_duplicates

    def current(self, incident_id):
        run = self.choice(self.runs[:8])
        lineage = {f"last_{name}": self.maybe(value) for name, value in run.items()}
        return self.record(incident_id) | lineage | {"loaded_at": run["snapshot_ts"]}

    def raw(self, inject_fault):
        record = self.record()
        updated_at = self.moment() - timedelta(days=60 if inject_fault else 0)
        raw_record = {
            "id": record["incident_id"],
            "incident_info": self.choice(_PLACES[:3]),
            "description": record["description"],
            "start_dt": self.choice(
                [f"{updated_at:%Y-%m-%d}", f" {updated_at:%Y-%m-%d %H:%M}\t"]
            ),
            "modified_dt": self.choice(
                [None, "", f"{updated_at:%Y-%m-%dT%H:%M:%S}.1234567-07:00"]
            ),
            "quadrant": record["quadrant"],
            "longitude": self.choice(["-31", " -3.1e1 ", "-31.", "NaN"]),
            "latitude": "+46.0",
            "count": self.choice([None, "2.9", "-.5"]),
            "point": self.maybe({"type": " POINT", "coordinates": [-31.0, 46.0]}),
            "sys_id": record["source_row_id"],
            "sys_version": record["source_version"],
            "sys_created_at": None,
            "sys_updated_at": self.maybe(f"{updated_at:%Y-%m-%dT%H:%M:%S}Z"),
        }
        if inject_fault:
            corrupt_field = self.choice(
                [name for name in raw_record if name != "point"]
            )
            raw_record[corrupt_field] = self.choice([None, "", "46d", "2025-11-31"])
        return raw_record

    def page(self):
        records = [
            self.raw(self.random() < 0.05) for _ in range(self.choice([0, 1, 2, 2, 2]))
        ]
        items = [
            {k.replace("sys_", ":"): v for k, v in record.items()} for record in records
        ]
        items = [
            item | self.choice([{}, {"count": 2}, {"extra": [1]}]) for item in items
        ]
        if self.random() < 0.2:
            return self.choice(
                [None, "", "[", "[] x", '{"data":{}}', '{"data":null}', '[7,"a"]']
            )
        return json.dumps(self.choice([items, {"took": 1, "data": items}]))

    def landed_run(self, run_number):
        return {
            "run_id": f"landed-{run_number}",
            "started_at": self.moment(),
            "command": self.choice(["pull", "pull", "backfill"]),
            "page_size": 2,
            "max_pages": self.choice([1, 2, 3]),
            "do_load": self.random() < 0.8,
            "do_merge": self.random() < 0.6,
        }

    def landed_file(self, file_number):
        faults = [
            {"count": 1.0},
            {"Count": 1},
            {"run_type": None},
            {"start_ts": ""},
            {"x": None},
        ]
        rows = [
            self.choice(self.runs)
            | self.record()
            | {"latitude": 46, "longitude": -31.5}
            for _ in range(self.choice([0, 1, 3]))
        ]
        rows = [row | self.choice(faults + [{}] * 25) for row in rows]
        lines = [json.dumps(row, default=datetime.isoformat) for row in rows]
        lines.insert(
            self.randrange(2), self.choice(["", " ", "\t", "", "", '{"cut', "[]"])
        )
        directory = self.choice(["raw/incremental", "raw/backfill", "RAW/backfill"])
        return {
            "file_path": f"{directory}/{file_number}.{self.choice(['jsonl', 'ndjson', 'jsonl.bak'])}",
            "modified_at": to_utc("2026-02-15T01:00")
            + timedelta(microseconds=self.randint(-1, 1)),
            "body": self.choice(["\n", "\r\n"]).join(lines),
        }

    def archived(self):
        validity = {
            "valid_from": self.maybe(self.moment()),
            "valid_to": self.maybe(self.moment()),
        }
        return (
            self.record() | validity | {"is_current": self.maybe(self.random() < 0.4)}
        )

    def tables(self):
        pages = [
            {
                "run_id": f"landed-{run_number}",
                "page_number": page_number,
                "body": self.page(),
            }
            for run_number in range(42)
            for page_number in self.sample(range(5), 3)
        ]
        watermark = ("road_feed", to_utc("2026-02-14T00:05"), to_utc("2026-02-15"))
        return {
            "bronze_incidents": self.log(),
            "silver_incidents": [
                self.current(str(n)) for n in ["HOT", "", *range(10, 200)]
            ],
            "source_records": [
                self.raw(n % 4 == 0) | {"record_no": n} for n in range(200)
            ],
            "source_watermarks": [
                dict(zip(schemas.WATERMARKS.names, watermark, strict=True))
            ],
            "snapshot_runs": [
                run | {"since_ts": self.maybe(self.moment())} for run in self.runs
            ],
            "landed_runs": [self.landed_run(run_number) for run_number in range(2, 44)],
            "landed_pages": pages + self.sample(pages, 10),
            "landed_files": [
                self.landed_file(file_number) for file_number in range(50)
            ],
            "archived_history": [self.archived() for _ in range(150)] * 2,
        }
