import csv
import io
import re
from collections import Counter, defaultdict

from tests.by_hand.values import MISSING_TOKENS, parse_clock, read
from tests.support import read_input_rows
from touchline.schemas import ALLOWED_VALUES, FOREIGN_KEYS, TABLES, TEXT


class CsvRecord:
    def __init__(self, file, record_number, header, fields):
        self.table = file["table_name"]
        self.league = file["league"]
        self.delivery = file["delivery"]
        self.place = file["file_id"], record_number
        self.ragged = len(fields) != len(header)
        self.raw = {} if self.ragged else dict(zip(header, fields))
        self.text = {
            name: text
            for name, text in {"body_part": "Other", **self.raw}.items()
            if text not in MISSING_TOKENS
        }
        self.row, self.faults = {}, [(None, "ragged", None)] if self.ragged else []
        for column in TABLES.get(self.table, ()):
            text = self.text.get(column.name)
            self.row[column.name] = read(text, column.dataType)
            if text is not None and self.row[column.name] is None:
                self.faults.append((column.name, "unreadable", text))
            if column.dataType == TEXT and len(text or "") > (
                50 if column.name in ("nationality", "position") else 100
            ):
                self.faults.append((column.name, "too_long", text))
        self.key = next(iter(self.row.values()), None)
        self.usable = self.key is not None and all(
            rule == "too_long" for _, rule, _ in self.faults
        )

    def timed(self):
        minute, half = parse_clock(text := self.text.get("minute") or "")
        if re.fullmatch(" *[0-9]{4,} *", text) and int(text) < 2**31:
            minute = int(text)
            half = 1 if int(text) <= 45 else 2
        return {
            **self.row,
            "minute": minute,
            "half": half if self.row["half"] is None else self.row["half"],
        }


class DeliveryOracle:
    """Compute each job's expected output from the CSV deliveries in a league directory."""

    def __init__(self, folder):
        self.folder, self.records = folder, []
        self.files = sorted(
            read_input_rows(folder, "csv_file"), key=lambda file: file["file_id"]
        )
        for file in self.files:
            csv_rows = list(
                filter(
                    None,
                    csv.reader(
                        io.StringIO(file["content"].removeprefix("\N{BOM}"), newline="")
                    ),
                )
            )
            self.records += [
                CsvRecord(file, number, csv_rows[0], fields)
                for number, fields in enumerate(csv_rows[1:], 1)
            ]

    def well_formed(self, *tables):
        return [
            record
            for record in self.records
            if not record.ragged and record.table in tables
        ]

    def oldest_first(self, table):
        return sorted(
            (r for r in self.well_formed(table) if r.usable),
            key=lambda record: (record.delivery, record.place),
        )

    def csv_read_members(self):
        return [
            (*record.place, *record.row.values())
            for record in self.well_formed("club_member")
        ]

    def csv_missing_values(self):
        values_by_column = defaultdict(list)
        for record in self.records:
            for name, text in record.raw.items():
                values_by_column[record.league, record.table, name].append(text)
        return [
            (
                *key,
                len(values),
                sum(value in MISSING_TOKENS for value in values),
                values.count(""),
            )
            for key, values in values_by_column.items()
        ]

    def check_cell_types(self):
        records_with_schema = (
            record for record in self.records if record.table in TABLES
        )
        return [
            (*record.place, column, record.table, rule, text)
            for record in records_with_schema
            for column, rule, text in record.faults
        ]

    def check_primary_keys(self):
        key_counts = Counter(
            (r.league, r.delivery, r.table, r.key) for r in self.well_formed(*TABLES)
        )
        for (*group_key, key), count in key_counts.items():
            if key is None:
                yield *group_key, None, "null_key", count
            elif count > 1:
                yield *group_key, str(key), "duplicate_key", count

    def goal_clock_backfill(self):
        return [
            (*record.place, *list(record.timed().values())[:3])
            for record in self.well_formed("goal")
        ]

    def csv_append_goals(self):
        existing_goals = read_input_rows(self.folder, "goal")
        skipped_match_ids = {None} | {goal["match_id"] for goal in existing_goals}
        latest_delivery = dict(
            sorted(
                (file["league"], file["delivery"])
                for file in self.files
                if file["table_name"] == "goal"
            )
        )
        new_records = [
            r
            for r in self.well_formed("goal")
            if r.delivery == latest_delivery[r.league]
            and r.row["match_id"] not in skipped_match_ids
        ]
        next_id = max((goal["goal_id"] for goal in existing_goals), default=0) + 1
        return [
            (goal_id, *list(record.timed().values())[1:])
            for goal_id, record in enumerate(new_records, next_id)
        ]

    def contract_upsert(self):
        existing = {
            row["member_id"]: row for row in read_input_rows(self.folder, "contract")
        }
        for key, row in (
            existing
            | {record.key: record.row for record in self.oldest_first("contract")}
        ).items():
            yield *row.values(), (
                "inserted"
                if key not in existing
                else "unchanged" if row == existing[key] else "updated"
            )

    def stream_csv_load(self):
        latest_records = {
            (record.league, record.key): record
            for record in self.oldest_first("player_stat")
        }
        output_columns = ("match_id", "member_id", "minutes", "goals", "xg", "started")
        return [
            (*key, record.delivery, *map(record.row.get, output_columns))
            for key, record in latest_records.items()
        ]

    def deliveries(self):
        tables_by_delivery = defaultdict(dict)
        for file in (file for file in self.files if file["table_name"] in TABLES):
            tables_by_delivery[file["league"], file["delivery"]][
                file["table_name"]
            ] = []
        for record in (record for record in self.records if record.table in TABLES):
            tables_by_delivery[record.league, record.delivery][record.table].append(
                record
            )
        return tables_by_delivery

    def csv_full_refresh(self):
        deliveries = self.deliveries()
        valid_keys = sorted(
            key for key, tables in deliveries.items() if is_valid_delivery(tables)
        )
        for key, tables in deliveries.items():
            status = (
                "refused"
                if key not in valid_keys
                else "published" if key in dict(valid_keys).items() else "superseded"
            )
            for name in TABLES:
                count = len(tables.get(name, ()))
                yield *key, name, status, count, count if status == "published" else 0


def is_valid_delivery(tables):
    if len(tables) < len(TABLES) or any(
        record.faults for records in tables.values() for record in records
    ):
        return False
    primary_keys = {
        name: {record.key for record in records} - {None}
        for name, records in tables.items()
    }
    stadiums = [
        record.row["stadium"]
        for record in tables["club"]
        if record.row["stadium"] is not None
    ]

    def get_distinct_values(table, column):
        return {record.row[column] for record in tables[table]} - {None}

    return (
        all(len(primary_keys[name]) == len(records) for name, records in tables.items())
        and len(stadiums) == len(set(stadiums))
        and all(
            get_distinct_values(fk.table, fk.column) <= primary_keys[fk.parent]
            for fk in FOREIGN_KEYS
        )
        and all(
            get_distinct_values("goal", column) <= set(allowed)
            for column, allowed in ALLOWED_VALUES.items()
        )
    )

    def delivery_changes(self):
        for table in TABLES:
            snapshots = {
                (file["league"], file["delivery"]): {}
                for file in self.files
                if file["table_name"] == table
            }
            for record in sorted(
                self.well_formed(table), key=lambda record: record.place
            ):
                row = record.timed() if table == "goal" else record.row
                if (key := row[TABLES[table].names[0]]) is not None:
                    snapshots[record.league, record.delivery][str(key)] = row
            for (league, delivery), after in snapshots.items():
                prev_delivery = max(
                    (n for name, n in snapshots if name == league and n < delivery),
                    default=None,
                )
                before = snapshots.get((league, prev_delivery), {})
                for key in before.keys() ^ after.keys():
                    yield league, delivery, table, key, prev_delivery, (
                        "inserted" if key in after else "deleted"
                    ), None
                for key in before.keys() & after.keys():
                    if changed_columns := [
                        name
                        for name in TABLES[table].names
                        if before[key][name] != after[key][name]
                    ]:
                        yield league, delivery, table, key, prev_delivery, "updated", ",".join(
                            changed_columns
                        )
