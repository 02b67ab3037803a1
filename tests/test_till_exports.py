"""Tests for till export ingestion, using Python's CSV parser as the reference."""

import csv
import io
import os
import random
from collections import Counter

import pyarrow.parquet as pq

from tests import brute_force
from tests.shops import HEADER
from tests.support import parametrize_queries, at, export, make_df, rows
from tillwise.plans.ingestion import LineStore
from tillwise.queries import files
from tillwise.sources import till_exports

SALE = "1,A1,MUG,2,1/3/2024 9:00,2.5,101,France"
SHOPS = ("larger_sample", "odd", "undated", "empty")

# Synthetic edge-case and malformed field values.
FIELDS = [
    "",
    " ",
    "NA",
    " NA",
    '"',
    '""',
    ",",
    'a"b',
    "\n",
    "\r\n",
    "\n\n",
    "\\",
    '\\"',
    "é\x85\0",
]
FIELDS += ["7", " -7 ", "4,75", "1e2", "1/3/2024 9:00", "2024-02-30 09:00:00"]


def parse_exports_in_python(data_dir):
    """Return a (file row, status, text records) tuple for each export."""
    exports = pq.read_table(f"{data_dir}/invoice_files.parquet").to_pylist()
    return [(file, *brute_force.parse_export(file["content"])) for file in exports]


def get_valid_records(records):
    return [
        typed
        for record in records
        if record and (typed := brute_force.typed_record(record))
    ]


@parametrize_queries(files.read_invoice_files, SHOPS)
def test_text_records_match_reference(answer):
    assert Counter(answer.rows) == Counter(
        (file["file_id"], *record)
        for file, _, records in parse_exports_in_python(answer.data_dir)
        for record in filter(None, records)
    )


@parametrize_queries(files.ingest_invoice_files, SHOPS)
def test_typed_lines_match_reference(answer):
    assert Counter(answer.rows) == Counter(
        (file["file_id"], *typed)
        for file, _, records in parse_exports_in_python(answer.data_dir)
        for typed in get_valid_records(records)
    )


@parametrize_queries(files.compact_line_table, SHOPS)
def test_compacted_table_contains_latest_version_of_each_export(answer):
    accepted = [
        parsed
        for parsed in parse_exports_in_python(answer.data_dir)
        if parsed[1] == "accepted"
    ]
    accepted.sort(key=lambda parsed: (parsed[0]["received_at"], parsed[0]["file_id"]))
    latest_by_name = {
        file["file_name"]: (file["file_id"], records) for file, _, records in accepted
    }
    assert answer.columns[-1] == ("year_month", "string")
    assert Counter(answer.rows) == Counter(
        (file_id, *typed, typed[4] and typed[4].isoformat()[:7])
        for file_id, records in latest_by_name.values()
        for typed in get_valid_records(records)
    )


@parametrize_queries(files.invoice_file_audit, SHOPS)
def test_audit_accounts_for_every_record(answer):
    parsed = parse_exports_in_python(answer.data_dir)
    expected = []
    for file, status, records in parsed:
        first_file_id = min(
            other["file_id"]
            for other, *_ in parsed
            if other["content"] == file["content"]
        )
        num_too_long = records.count(None)
        num_loaded = len(get_valid_records(records))
        counts = (
            len(records),
            num_too_long,
            len(records) - num_too_long - num_loaded,
            num_loaded,
        )
        duplicate_of = first_file_id if first_file_id < file["file_id"] else None
        expected.append(
            (file["file_id"], file["file_name"], status, *counts, duplicate_of)
        )
    assert sorted(answer.rows) == sorted(expected)


@parametrize_queries(files.quarantined_records, SHOPS)
def test_quarantine_identifies_all_rejected_files_and_records(answer):
    expected = []
    for file, status, records in parse_exports_in_python(answer.data_dir):
        invalid_positions = [
            n
            for n, record in enumerate(records, start=1)
            if not get_valid_records([record])
        ]
        expected += [
            (file["file_id"], n)
            for n in ([None] if status == "refused" else invalid_positions)
        ]
    assert Counter((row[0], row[2]) for row in answer.rows) == Counter(expected)


def random_export(rng: random.Random) -> str:
    header = [
        rng.choice(["{}", " {}\t", "\xa0{}"]).format(name) for name in HEADER.split(",")
    ]
    header += rng.choice([[], [], ["Till"], ["", ""], ["Country"]])
    rng.shuffle(header)
    field_counts = rng.choices(
        [len(header)] * 5 + [0, 1, 4, len(header) + 1], k=rng.randrange(30)
    )
    records = [rng.choices(FIELDS, k=count) for count in field_counts]
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    line_ending = rng.choice(["\n", "\r\n"])
    csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerows(
        [[], header, *records]
    )
    return buffer.getvalue().removesuffix(rng.choice(["", line_ending]))


def test_random_exports_match_python_csv_parser(spark):
    rng = random.Random(8)
    exports = [export(file_id, random_export(rng)) for file_id in range(200)]
    actual = rows(
        till_exports.read_invoice_files(make_df(spark, "invoice_files", exports))
    )
    assert len(actual) > 1000
    assert Counter(actual) == Counter(
        (file["file_id"], *record)
        for file in exports
        for record in filter(None, brute_force.parse_export(file["content"])[1])
    )


def test_long_fields_and_multi_chunk_files_are_not_truncated(spark):
    description = 'a,"b"\n' * 50_000
    quoted = '"' + description.replace('"', '""') + '"'
    sales = [SALE] * (2 * till_exports.RECORDS_PER_CHUNK)
    content = "\n".join([HEADER, SALE.replace("MUG", quoted), *sales, HEADER])
    parsed_df = till_exports.parse_records(
        make_df(spark, "invoice_files", [export(1, content)])
    )
    description_counts = Counter(
        row.description for row in till_exports.get_valid_lines(parsed_df).collect()
    )
    assert description_counts == {description: 1, "MUG": len(sales)}
    repeated_header = (1, "till_1.csv", len(sales) + 2, "unreadable_quantity", HEADER)
    assert rows(till_exports.get_quarantined_records(parsed_df)) == [repeated_header]


def test_unmatched_quote_does_not_consume_subsequent_records(spark):
    descriptions = ['FRAME 7" OAK', "MUG", 'FRAME 9"', '"LAMP', "PIN"]
    content = "\n".join(
        [HEADER, *(SALE.replace("MUG", description) for description in descriptions)]
    )
    records_df = till_exports.read_invoice_files(
        make_df(spark, "invoice_files", [export(1, content)])
    )
    assert [row.description for row in records_df.collect()] == descriptions


def test_store_loads_each_file_id_once(spark, tmp_path):
    accepted = export(1, f"{HEADER}\n{SALE}\n{SALE},extra")
    rejected = export(2, HEADER.lower())
    redelivered = accepted | {"file_id": 3}
    for batch in (
        [accepted, rejected],
        [accepted, rejected],
        [accepted, rejected, redelivered],
    ):
        store = LineStore(spark, str(tmp_path))
        store.load(make_df(spark, "invoice_files", batch))
    sale = ("1", "A1", "MUG", 2, at("2024-01-03 09:00"), 2.5, "101", "France")
    assert sorted(rows(store.lines())) == [(1, *sale), (3, *sale)]
    reasons = sorted(rows(store.quarantine().select("file_id", "reason")))
    assert reasons == [(1, "too_long"), (2, "refused_header"), (3, "too_long")]


def test_corrected_file_supersedes_original_and_reload_is_idempotent(spark, tmp_path):
    inbox = tmp_path / "inbox"
    (inbox / "north").mkdir(parents=True)
    for file_name in ("a.csv", "B.CSV", "north/a.csv"):
        (inbox / file_name).write_text(f"{HEADER}\n{SALE}")
    store = LineStore(spark, str(tmp_path / "store"))
    store.load(till_exports.read_exports(spark, str(inbox)))
    (inbox / "a.csv").write_text(f"{HEADER}\n{SALE.replace('MUG', 'CUP')}")
    os.utime(inbox / "a.csv", (1e9, 1e9))
    for _ in range(2):
        store.load(till_exports.read_exports(spark, str(inbox)))
    assert sorted(row.description for row in store.lines().collect()) == [
        "CUP",
        "MUG",
        "MUG",
    ]
    assert store.files().count() == 4


def test_compaction_partitions_by_month_and_excludes_superseded_lines(spark, tmp_path):
    original = export(1, f"{HEADER}\n{SALE}")
    corrected = export(2, f"{HEADER}\n{SALE.replace('1/3', '2/3')}") | {
        "file_name": "till_1.csv"
    }
    rejected = export(3, "No,Such,Header") | {"file_name": "till_1.csv"}
    store = LineStore(spark, str(tmp_path))
    for batch in ([corrected], [original, rejected], [original]):
        store.load(make_df(spark, "invoice_files", batch), supersede=True)
        store.compact()
        assert store.expire() == []
    assert rows(store.monthly_lines().select("file_id", "year_month")) == [
        (2, "2024-02")
    ]
    partition_dirs = [
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("lines/*=*/*=2024*")
    ]
    assert partition_dirs == ["lines/snapshot=1/year_month=2024-02"]


def test_csv_files_are_discovered_recursively(spark, tmp_path):
    (tmp_path / "north").mkdir()
    for file_name in ("a.csv", "north/b.csv", "notes.txt"):
        (tmp_path / file_name).write_text(f"{HEADER}\n{SALE}")
    exports_df = till_exports.read_exports(spark, str(tmp_path))
    assert sorted(rows(exports_df.select("file_name"))) == [("a.csv",), ("b.csv",)]
    assert (
        till_exports.read_invoice_files(exports_df).select("file_id").distinct().count()
        == 2
    )
