"""Loading real files from an incoming folder, and the ingest run. The broken lines and files are made up."""

import base64
import os
import zlib
from dataclasses import replace

import pytest

from tests.building import (
    TRANSACTION_HEADER,
    Stop,
    at,
    inject_write_failure,
    make_df,
    make_transaction,
)
from tests.comparing import assert_same_rows
from txmart import schemas
from txmart.ingest.sink_copy import compact_stream_copies, copy_sink
from txmart.models.staging import stage_stream
from txmart.plans.ingest import run_ingest
from txmart.sources.statements import COLUMN_HEADERS
from txmart.streaming.landed_files import watch_folder
from txmart.streaming.running import UNTIL_CAUGHT_UP

FIRST, SECOND, THIRD = (at(f"2025-10-01 00:{minute}") for minute in (15, 30, 45))
USER_LINE = 'ann,Ann,Lee,ann@mail.example,41,low,gold,moderate,Salem,OR,USA,2025-09-01,"rent,health",TRUE,web'


def make_csv_line(tx_id: str, amount: str = "1.50") -> str:
    return f"{tx_id},ann,{amount},USD,Shop,rent,2025-09-01T10:00:00Z"


@pytest.fixture
def incoming(tmp_path):
    folder = tmp_path / "incoming"
    folder.mkdir()
    return folder


@pytest.fixture
def land(incoming):
    return lambda name, *lines: (incoming / name).write_text(
        "\n".join([TRANSACTION_HEADER, *lines])
    )


def get_loaded_ids(warehouse) -> list[str]:
    return sorted(
        row.tx_id for row in warehouse.read("raw_transactions_batch").collect()
    )


def test_the_watcher_loads_each_name_once_across_a_failure(
    spark, warehouse, incoming, land
):
    def watch() -> None:
        watch_folder(warehouse, str(incoming), UNTIL_CAUGHT_UP).awaitTermination()

    warehouse["raw_transactions_batch"].append(
        make_df(
            spark, schemas.RAW_BATCH, [make_transaction("old", source_file="old.csv")]
        )
    )
    land("old.csv", make_csv_line("passed over"))
    land("first.csv", make_csv_line("a"), "bad")
    with inject_write_failure("quarantined_lines"), pytest.raises(
        Exception, match=Stop.__name__
    ):
        watch()
    watch()
    land("first.csv", make_csv_line("offered again"))
    land("second.csv", make_csv_line("b"))
    watch()
    assert (
        get_loaded_ids(warehouse) == ["a", "b", "old"]
        and warehouse.read("quarantined_lines").count() == 1
    )


def test_the_watcher_loads_a_file_that_is_offered_again_corrected(
    warehouse, incoming, land
):
    for sent in (
        make_csv_line("a").replace(",", ";"),
        make_csv_line("a", "12.50"),
        make_csv_line("too late"),
    ):
        land("x.csv", sent)
        watch_folder(warehouse, str(incoming), UNTIL_CAUGHT_UP).awaitTermination()
    assert get_loaded_ids(warehouse) == ["a"]
    outcomes = warehouse.read("file_loads").select(
        "rows_loaded", "rows_rejected", "reason"
    )
    assert_same_rows(
        outcomes, [(0, 1, None), (1, 0, None), (0, 0, "Name already loaded")]
    )


def statement(
    *pages: str, filters: str = "", encode=bytes, titled_pages: int = 99
) -> bytes:
    titles = " ".join(f"({title}) Tj 100 0 Td" for title in COLUMN_HEADERS)
    letterhead = "BT 10 750 Td (A bank) Tj 200 0 Td (September) Tj ET"
    contents = [
        f"{letterhead} BT 10 700 Td {titles} ET {page}" for page in pages[:titled_pages]
    ]
    contents += [f"{letterhead} {page}" for page in pages[titled_pages:]]
    streams = [
        b"1 0 obj << %b >>\nstream\n%b\nendstream endobj\n"
        % (filters.encode(), encode(content.encode("cp1252")))
        for content in contents
    ]
    return b"%PDF-1.4\n" + b"".join(streams) + b"%%EOF\n"


def make_pdf_row(height: int, *cells: str) -> str:
    return " ".join(
        f"BT 1 0 0 1 {12 + 100 * place} {height} Tm {cell} ET"
        for place, cell in enumerate(cells)
        if cell
    )


def append_to_sink(warehouse, *rows: dict) -> None:
    sink = warehouse["transactions_sink"]
    sink.append(make_df(warehouse.spark, sink.spec.schema, rows))


def test_sink_copies_pile_up_and_fold_without_changing_what_is_staged(warehouse):
    append_to_sink(
        warehouse, make_transaction("a"), make_transaction("b", None, merchant=None)
    )
    assert [
        copy_sink(warehouse, time).rows_inserted for time in (FIRST, FIRST, SECOND)
    ] == [2, 0, 2]
    compact_stream_copies(warehouse)
    copy_sink(warehouse, THIRD)

    before = stage_stream(warehouse.read("raw_transactions_stream"))
    folded = compact_stream_copies(warehouse).select(
        "tx_id", "first_copied_at", "airflow_ingested_at", "copy_count"
    )
    assert_same_rows(folded, [("a", FIRST, THIRD, 3), ("b", FIRST, THIRD, 3)])
    assert_same_rows(stage_stream(warehouse.read("raw_transactions_stream")), before)


def test_only_new_sink_rows_are_shipped_however_old_they_are(warehouse):
    append_to_sink(warehouse, make_transaction("a"))
    copy_sink(warehouse, FIRST, only_new=True)
    append_to_sink(warehouse, make_transaction("b", ingested_at=at("2020-01-01")))
    copies = [copy_sink(warehouse, time, only_new=True) for time in (SECOND, THIRD)]
    assert [(copy.rows_extracted, copy.rows_inserted) for copy in copies] == [
        (1, 1),
        (0, 0),
    ]


def test_the_ingest_run_loads_nothing_if_an_input_is_missing(warehouse, incoming, land):
    append_to_sink(warehouse, make_transaction("a"))
    with pytest.raises(
        FileNotFoundError, match="raw_transactions_batch.*files to load"
    ):
        run_ingest(warehouse, str(incoming), FIRST)
    assert not warehouse["raw_transactions_stream"].exists()


def test_the_ingest_runs_loads_fail_apart_and_a_restart_repeats_none(
    warehouse, incoming, land
):
    warehouse.create_inputs()
    append_to_sink(warehouse, make_transaction("streamed"))
    land("first.csv", make_csv_line("a"), "bad")
    with inject_write_failure("raw_transactions_stream"), pytest.raises(Stop):
        run_ingest(warehouse, str(incoming), FIRST)
    summary = run_ingest(warehouse, str(incoming), FIRST).collect()
    assert {
        table.target_table: (table.rows_before, table.rows_loaded, table.rows_after)
        for table in summary
    } == {
        "raw_transactions_batch": (1, 0, 1),
        "raw_transactions_stream": (0, 1, 1),
        "raw_user_registrations": (0, 0, 0),
    }
