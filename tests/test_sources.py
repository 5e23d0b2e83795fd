"""Test typed, lossless, fault-tolerant reads of ERP responses, CSV extracts and database tables."""

from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tests.tables import to_multiset, make_document, rows
from tillbook.functions.text import parse_integer
from tillbook.sources import erp, extracts
from tillbook.sources.database import DatabaseTable, read_database

# Synthetic responses, most of them deliberately malformed: (status, body, expected error).
RESPONSE_CASES = [
    (201, ' {"DocEntry": 1, "DocNum": 2, "Other": []}\n', None),
    (200, "null", "no response"),
    (200, '{"DocEntry": 1, "DocNum": 2', "no response"),
    (200, '{"DocEntry": 1, "DocNum": 2, "Lines": [{}', "no response"),
    (200, '{"DocEntry": 1, "DocNum": 2} <html>', "no response"),
    (200, '{"DocEntry":1,"DocNum":2} junk}', "no response"),
    (200, '{"DocEntry":1,"DocNum":2}{"DocEntry":3,"DocNum":4}', "no response"),
    (200, '{"DocEntry":1,"DocNum":2},{"_seal":0}]}', "no response"),
    (200, '{"DocEntry":"1","DocNum":2}', "no response"),
    (200, '{"DocEntry":1,"DocNum":2,"Base":{"DocNum":"A-7"}}', None),
    (200, '[{"DocEntry": 1, "DocNum": 2}]', "no response"),
    (200, "{'DocEntry': 1, 'DocNum': 2}", "no response"),
    (200, '{"DocEntry": 1.5, "DocNum": 2}', "no response"),
    (300, '{"DocEntry": 1, "DocNum": 2}', '{"DocEntry": 1, "DocNum": 2}'),
    (400, '{"error": {"message": {"value": "caf\\u00e9\\n"}}}', "café\n"),
    (400, '{"error": {"message": "flat"}}', '{"error": {"message": "flat"}}'),
    (
        400,
        '{"error":{"message":{"value":{"a":1}}}}',
        '{"error":{"message":{"value":{"a":1}}}}',
    ),
    (400, '{"error":{"message":{"value":7}}}', '{"error":{"message":{"value":7}}}'),
    (502, "Bad gateway", "Bad gateway"),
    (0, None, ""),
]
# Synthetic strings that exercise CSV parsing edge cases.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    '"',
    '""',
    'a,"限"',
    "\\",
    '\\"',
    "\n",
    "a\r\nb\r",
    "#",
    "null",
    "\\N",
]


def test_success_requires_well_formed_response_with_both_ids(make_books):
    books = make_books(
        erp_responses=[{"http_status": s, "body": b} for s, b, _ in RESPONSE_CASES]
    )
    actual = rows(
        erp.read_replies(books["erp_responses"]), "response_id", "error", "doc_num"
    )
    assert actual == [
        (n, e, 2 if e is None else None)
        for n, (_, _, e) in enumerate(RESPONSE_CASES, 1)
    ]


def test_stock_parsing_keeps_first_entry_per_warehouse_and_skips_malformed_bodies(
    make_books,
):
    entries = '{"WarehouseCode": "w", "Committed": 0.0001}, {"WarehouseCode": "W", "InStock": 9}'
    prefix = '{"ItemWarehouseInfoCollection": [' + entries
    books = make_books(
        erp_stock=[
            {
                "sku": "whole",
                "body": prefix + ', {"WarehouseCode": null}], "InStock": "yes"}',
            },
            {"sku": "tail", "body": prefix + "]} junk}"},
            {"sku": "text for a number", "body": prefix + ', {"InStock": "1,5"}]}'},
            {"sku": "escaped name", "body": prefix + ', {"\\u0049nStock": "1,5"}]}'},
            {"sku": "number for a text", "body": prefix + ', {"WarehouseCode": 7}]}'},
            {"sku": "cut off", "body": prefix},
            {"sku": "other shape", "body": prefix + ', {"InStock": {}}]}'},
        ]
    )
    available = rows(
        erp.stock_availability(books["erp_stock"]), "sku", "warehouse", "available"
    )
    assert available == [("whole", "W", Decimal("-0.0001"))]


def test_document_with_trailing_garbage_yields_no_lines(make_books):
    valid_doc = make_document(1)
    books = make_books(
        erp_documents=[valid_doc, make_document(2, body=valid_doc["body"] + " junk}")]
    )
    assert rows(
        erp.explode_open_document_lines(books["erp_documents"]), "doc_entry"
    ) == [(1,)]


def test_parse_integer_accepts_only_valid_32_bit_integers(spark):
    expected = {" 007\n": 7, "+4": 4, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(
        ["2147483648", "4.5", "1e3", "", "7-X", "1 2", "\f7", "٧"]
    )
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(rows(df.select("text", parse_integer("text")))) == expected


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.text(' \t\r\n,"\\#aé限'), min_size=20, max_size=20))
def test_csv_extract_round_trip_is_lossless(spark, make_books, tmp_path_factory, texts):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 999999)
    lines = make_books(
        pos_lines=[
            {
                "description": text,
                "txn_category": text,
                "store": "007",
                "sold_at": timestamp,
            }
            for text in EDGE_CASE_STRINGS + texts
        ]
    )["pos_lines"]
    csv_dir = str(tmp_path_factory.mktemp("extracts") / "csv")
    extracts.write_extracts(lines, csv_dir)
    assert to_multiset(extracts.read_extracts(spark, csv_dir).collect()) == to_multiset(
        (*line, None, "loaded") for line in lines.collect()
    )


def test_load_quarantines_malformed_records_and_validates_row_count(
    spark, make_books, tmp_path
):
    lines = make_books(pos_lines=[{}, {"qty": 0, "description": "two\nlines"}])[
        "pos_lines"
    ]
    # Inject a synthetic malformed quantity.
    qty = when(col("qty") == 0, "n/a").otherwise(col("qty").cast("string"))
    extracts.write_extracts(lines.withColumn("qty", qty), f"{tmp_path}/csv")
    records = extracts.load_extracts(
        spark, f"{tmp_path}/csv", f"{tmp_path}/table", exported=2
    )
    assert rows(records, "status", "qty", "description") == [
        ("loaded", 1, None),
        ("quarantined", None, "two\nlines"),
    ]
    assert (tmp_path / "table/status=loaded/day=2025-03-20").is_dir()
    assert (
        "n/a"
        in spark.read.parquet(f"{tmp_path}/table/status=quarantined/*")
        .first()
        .raw_record
    )
    with pytest.raises(ValueError, match="3 records were exported but 2"):
        extracts.load_extracts(
            spark, f"{tmp_path}/csv", f"{tmp_path}/other", exported=3
        )


class RecordingReader:
    """Fake JDBC reader that records each read's options and returns predefined DataFrames."""

    def __init__(self, *dfs):
        self.frames, self.reads = list(dfs), []

    def format(self, name):
        assert name == "jdbc"
        return self

    def options(self, **options):
        self.reads.append(options)
        return self

    def load(self):
        return self.frames.pop(0)


@pytest.mark.parametrize(
    ("bounds", "ranges"), [("5, 90", (5, 90, 4)), ("NULL, NULL", (None,) * 3)]
)
def test_jdbc_read_is_range_partitioned_and_conformed_to_schema(spark, bounds, ranges):
    table_sql = (
        "SELECT 'CASH' Code, 100 account, 'Cash' payment_type, '' description, 1 id"
    )
    reader = RecordingReader(spark.sql(f"SELECT {bounds}"), spark.sql(table_sql))
    source = DatabaseTable(
        "jdbc:none", "tenders", "id", 4, columns={"Code": "tender_id"}
    )
    result = read_database(SimpleNamespace(read=reader), "tender_map", source)
    assert rows(result) == [("CASH", "100", "Cash", "")]
    assert (
        tuple(map(reader.reads[1].get, ["lowerBound", "upperBound", "numPartitions"]))
        == ranges
    )
