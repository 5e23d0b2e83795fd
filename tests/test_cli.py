"""Test that the CLI runs jobs with the given settings."""

import pytest

from tests.tables import accepted_response, rows, stock, write_table, write_tables
from tillbook import Books
from tillbook.cli import main
from tillbook.sources import extracts


@pytest.fixture
def folders(spark, tmp_path):
    lines = [{"view_type": "Kiosk"}, {"line_no": 2}]
    source = write_tables(tmp_path, store_map=[{"warehouse": "W1"}], pos_lines=lines)
    return ["--source", source, "--state", f"{tmp_path}/state"]


def test_query_reads_state_written_by_sync(spark, tmp_path, folders, capsys):
    main(
        [
            "sync",
            "--ingest-only",
            "--view-type",
            "kiosk",
            "--run-at",
            "2025-03-31",
            *folders,
        ]
    )
    assert "|ingest|new      |1 " in capsys.readouterr().out
    main(
        [
            "query",
            "duty_distribution",
            "--source",
            folders[-1],
            "--output",
            f"{tmp_path}/report",
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/report")) == [("DF", "DF", 1)]


def test_outbox_excludes_requests_accepted_by_erp(spark, tmp_path):
    source = write_tables(
        tmp_path,
        store_map=[{"warehouse": "W1"}],
        sales_ledger=[
            {"txn_key": key, "sku": "SVC"} for key in ("accepted", "waiting")
        ],
        erp_responses=[accepted_response(1, txn_key="accepted")],
    )
    common_args = ["--source", source, "--state", f"{tmp_path}/state"]
    main(["sync", *common_args])
    main(["outbox", "--output", f"{tmp_path}/to_send", *common_args])
    outbox_df = spark.read.json(f"{tmp_path}/to_send")
    assert rows(outbox_df, "endpoint", "txn_key") == [("DeliveryNotes", "waiting")]


def test_strict_stock_keeps_reservation_after_recorded_timeout(spark, tmp_path, capsys):
    source = write_tables(
        tmp_path,
        store_map=[{"warehouse": "W1"}],
        erp_stock=[stock(W1=1)],
        sales_ledger=[{}],
        pos_lines=[{"seq": 0}],
        erp_next_replies=[{"http_status": 0}, accepted_response(70, attempt=2)],
    )
    common_args = ["--strict-stock", "--source", source, "--state", f"{tmp_path}/state"]
    post_args = [
        "post",
        "--gateway",
        "tillbook.plans.exchange:StoredGateway",
        *common_args,
    ]
    main([*post_args, "--backlog-only"])
    main(["held", *common_args])
    assert "|A|W1|1.0000|1|" in capsys.readouterr().out.replace(" ", "")
    main(post_args)
    books = Books(spark, common_args[-1])
    assert rows(books.ledger(), "txn_key", "doc_num") == [("1T0", -1), ("1T1", 70)]
    first_id, second_id = rows(books["dispatched"], "request_id")
    assert first_id == second_id


def test_stream_processes_available_data_and_stops(spark, tmp_path, folders):
    (tmp_path / "feeds/pos_lines").mkdir(parents=True)
    write_table(tmp_path / "feeds/pos_lines/0.parquet", "pos_lines", [{"seq": 5}])
    main(["stream", "ingest_lines", "--feeds", f"{tmp_path}/feeds", *folders])
    assert rows(Books(spark, folders[-1]).ledger(), "txn_key") == [("1T5",)]


def test_import_extracts_appends_to_pos_lines(spark, tmp_path, folders):
    extracts.write_extracts(Books(spark, folders[1])["pos_lines"], f"{tmp_path}/csv")
    options = ["--target", f"{tmp_path}/typed", "--exported", "2"]
    main(["import-extracts", f"{tmp_path}/csv", *options, *folders])
    assert Books(spark, folders[-1])["pos_lines"].count() == 4


def test_sync_modes_are_mutually_exclusive(folders):
    with pytest.raises(SystemExit):
        main(["sync", "--backfill-entries", "--backfill-tickets", *folders])
