import pytest

from tallyhouse import RunStore, schemas
from tallyhouse.cli import main
from tests.builders import (
    make_contact,
    make_download,
    person,
    purchase,
    write_club_tables,
    write_table,
)


@pytest.fixture
def club(spark, tmp_path) -> str:
    return write_club_tables(
        tmp_path / "club", roster=[person()], contacts=[make_contact(1)]
    )


def run(command: str) -> None:
    main(command.split())


def build_bill_command(data_dir: str, purchases_path: str, output_dir: str) -> str:
    return f"""
        bill --purchases {purchases_path} --purchase-ledger {data_dir}/purchase_ledger.parquet
        --roster {data_dir}/roster.parquet --contacts {data_dir}/contacts.parquet
        --issued-invoices {data_dir}/issued_invoices.parquet
        --output {output_dir} --run-id july --invoice-date 2024-07-31
    """


def test_intake_bill_deliver_and_export_ledger_end_to_end(club, tmp_path, capsys):
    record = "Anna;Adler;01.07.2024 18:00;Bier;1;2,50;Nicht gezahlt;"
    site_dir = tmp_path / "downloads" / "Nord"
    site_dir.mkdir(parents=True)
    for name in ("first.csv", "overlapping.csv"):
        (site_dir / name).write_bytes(make_download(0, record, "ragged")[-1])

    merged_path = f"{tmp_path}/merged"
    run(
        f"intake --downloads {site_dir.parent} --output {tmp_path}/in --run-id 1 --purchases {merged_path}"
    )
    run(
        build_bill_command(club, merged_path, f"{tmp_path}/runs")
        + " --drinks-account bar"
    )
    run(f"""
        deliver --runs {tmp_path}/runs --journal {tmp_path}/journal --drop-folder {tmp_path}/drop
        --requests-per-second 100
    """)
    run(f"""
        export-ledger --purchase-ledger {club}/purchase_ledger.parquet --runs {tmp_path}/runs
        --output {tmp_path}/ledger
    """)

    assert "2024-1" in capsys.readouterr().out
    assert (
        '"billing_account":"bar"'
        in (tmp_path / "drop" / "invoice-2024-1.json").read_text()
    )
    exported = [path.read_text("latin-1") for path in tmp_path.glob("ledger/csv/*.csv")]
    assert "".join(exported).count(record) == 1


def test_invalid_input_schema_exits_with_error_message(club, store, capsys):
    with pytest.raises(SystemExit):
        run(build_bill_command(club, f"{club}/roster.parquet", store.root))
    assert "lacks required columns: purchased_at" in capsys.readouterr().err


def test_missing_paths_exit_with_error_message(club, store, capsys):
    export_command = f"export-ledger --purchase-ledger {club}/purchase_ledger.parquet --output {club}/new"
    for command, message in (
        (
            build_bill_command(club, f"{club}/absent.csv", store.root),
            "purchases not found at",
        ),
        (f"{export_command} --runs {club}/absent", "there is no committed run"),
    ):
        with pytest.raises(SystemExit):
            run(command)
        assert message in capsys.readouterr().err


def test_read_returns_latest_table_state(spark, store, tmp_path):
    for name in ("first", "second"):
        write_table(
            tmp_path / "arrivals" / f"{name}.parquet",
            [purchase()],
            schemas.PURCHASES_SCHEMA,
        )
    run(
        f"stream tabs --arrivals {tmp_path}/arrivals --output {store.root} --files-per-batch 1"
    )
    run(f"read tabs --runs {store.root} --output {tmp_path}/tabs")
    assert [
        tab.row_count for tab in spark.read.parquet(f"{tmp_path}/tabs").collect()
    ] == [2]


def test_stream_resumes_after_restart(spark, club, store, tmp_path):
    for name in ("first", "second"):
        write_table(
            tmp_path / "arrivals" / f"{name}.parquet",
            [purchase()],
            schemas.PURCHASES_SCHEMA,
        )
        run(f"""
            stream billing --arrivals {tmp_path}/arrivals --data {club} --output {store.root}
            --invoice-date 2024-12-06
        """)
    invoices = RunStore(spark, store.root).read("invoices").collect()
    assert sorted(row.invoice_number for row in invoices) == ["2024-1", "2024-2"]


@pytest.mark.parametrize("first", ["retry", "batch"])
def test_stream_retry_and_batch_run_bill_each_row_once(
    spark, club, store, tmp_path, first
):
    arrivals_dir = tmp_path / "arrivals"
    corrected_data_dir = write_club_tables(
        tmp_path / "mended",
        roster=[person(), person("Kim Neu")],
        contacts=[make_contact(1), make_contact(2, "Kim Neu")],
    )
    date_option = "--invoice-date 2024-07-01"
    stream_command = f"stream billing --arrivals {arrivals_dir} --data {club} --output {store.root} {date_option}"
    commands = {
        "retry": f"follow-up retry-held --data {corrected_data_dir} --runs {store.root} --run-id again {date_option}",
        "batch": build_bill_command(corrected_data_dir, str(arrivals_dir), store.root),
    }
    write_table(
        arrivals_dir / "first.parquet",
        [purchase(), purchase("Kim Neu")],
        schemas.PURCHASES_SCHEMA,
    )
    run(stream_command)
    write_table(
        arrivals_dir / "second.parquet",
        [purchase(product="Tee")],
        schemas.PURCHASES_SCHEMA,
    )
    for command in (commands.pop(first), stream_command, *commands.values()):
        run(command)

    invoices = RunStore(spark, store.root).read("invoices").collect()
    assert sorted(row.invoice_number for row in invoices) == [
        "2024-1",
        "2024-2",
        "2024-3",
    ]
    billed_row_counts = sorted((row.last_name, row.row_count) for row in invoices)
    assert billed_row_counts == [("Adler", 1), ("Adler", 1), ("Neu", 1)]


def test_lists_queries_and_writes_query_result(spark, small_tables, tmp_path, capsys):
    run("list")
    assert "top_debtors: Rank the hundred payers" in capsys.readouterr().out
    run(f"query last_invoice_sequence --data {small_tables} --output {tmp_path}/result")
    assert "next_number" in spark.read.parquet(f"{tmp_path}/result").columns
