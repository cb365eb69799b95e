"""Tests for parsing and merging raw downloads. The malformed files are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.plans.intake import (
    QUARANTINE,
    RECORDS,
    import_downloads,
    merge_downloads,
)
from tallyhouse.sources.downloads import parse_downloads, get_purchase_records
from tests.builders import CSV_HEADER, make_download, make_df
from tests.compare import assert_same_rows


def make_files_df(spark, *rows):
    return make_df(spark, rows, schemas.EXPORT_FILES_SCHEMA)


def make_csv_line(product: str, status: str = schemas.UNPAID) -> str:
    return f"Anna;Adler;01.07.2024 18:00;{product};1;2,50;{status};"


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parser_round_trips_csv_writer_output(spark, line_end):
    rng = random.Random(0)
    rows = [
        ["".join(rng.choices(' ;"\\\r\näa', k=rng.randrange(5))) for _ in range(8)]
        for _ in range(500)
    ]
    rows.append(['"a;' * 100_000] * 8)
    buffer = io.StringIO()
    writer = csv.writer(buffer, delimiter=";", lineterminator=line_end)
    writer.writerows([list(schemas.PURCHASE_HEADERS), *rows])
    file = (
        *make_download(1)[:-1],
        buffer.getvalue().removesuffix(line_end).encode("latin-1"),
    )

    records_df = get_purchase_records(
        parse_downloads(make_files_df(spark, file), block_size=7)
    )
    expected = [[value or None for value in row] for row in rows]
    assert_same_rows(records_df.select(*schemas.PURCHASE_COLUMNS), expected)


def test_import_keeps_unknown_columns_and_quarantines_malformed_input(spark, store):
    missing_price_file = make_download(
        3, "a;b", header=CSV_HEADER.replace("Preis", "Betrag")
    )
    header_with_till = CSV_HEADER.replace("Notiz", "Kasse")
    files_df = make_files_df(
        spark,
        make_download(
            1, make_csv_line("Bier") + "7", "", "too;short", header=header_with_till
        ),
        make_download(2, header=""),
        missing_price_file,
        make_download(4),
    )
    run = import_downloads(store, "import", files_df)

    (record,) = run[RECORDS].collect()
    assert (record.product, record.note, record.other_columns) == (
        "Bier",
        None,
        {"Kasse": "7"},
    )
    assert_same_rows(
        run[QUARANTINE].select(
            "file_id", "problem", "missing_columns", "record", "file_bytes"
        ),
        [
            (1, "ragged", None, "too;short", None),
            (2, "empty", None, None, b"\r\n"),
            (3, "missing_columns", "Preis", None, missing_price_file[-1]),
        ],
    )


def test_large_file_is_read_once_and_parsed_in_parallel(spark, store):
    large_file_df = make_files_df(
        spark, make_download(1, *[make_csv_line("Bier"), "too;short"] * 10_000)
    )
    partitions_df = (
        parse_downloads(large_file_df)
        .select("is_whole", F.spark_partition_id())
        .distinct()
    )
    assert [
        count > 4 for _, count in partitions_df.groupBy("is_whole").count().collect()
    ] == [True] * 2

    read_count = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    run = import_downloads(
        store,
        "import",
        large_file_df.mapInArrow(count_reads, schemas.EXPORT_FILES_SCHEMA),
    )
    assert (read_count.value, run[RECORDS].count(), run[QUARANTINE].count()) == (
        1,
        10_000,
        10_000,
    )


OLD_DOWNLOAD = make_download(
    9,
    make_csv_line("Bier"),
    make_csv_line("Bier"),
    make_csv_line("Bier"),
    make_csv_line("Tee"),
    day=1,
)
NEW_DOWNLOAD = make_download(
    2,
    make_csv_line("Bier"),
    make_csv_line("Bier", schemas.PAID),
    make_csv_line("Spezi"),
    make_csv_line("Spezi"),
    day=8,
)
OTHER_SITE_DOWNLOAD = make_download(3, make_csv_line("Bier"), site="Süd")


@pytest.mark.parametrize(
    "batches",
    [
        [[OLD_DOWNLOAD, NEW_DOWNLOAD, OTHER_SITE_DOWNLOAD]],
        [[OLD_DOWNLOAD, OTHER_SITE_DOWNLOAD], [NEW_DOWNLOAD]],
        [[NEW_DOWNLOAD], [OLD_DOWNLOAD], [NEW_DOWNLOAD, OTHER_SITE_DOWNLOAD]],
    ],
    ids=["at once", "in order", "late and twice"],
)
def test_merge_prefers_latest_file_regardless_of_arrival_order(spark, store, batches):
    for batch_id, batch in enumerate(batches):
        merged_df = merge_downloads(store, str(batch_id), make_files_df(spark, *batch))
    assert_same_rows(
        merged_df.select("file_id", "product", "paid_status"),
        [
            (2, "Bier", schemas.UNPAID),
            (2, "Bier", schemas.PAID),
            (2, "Spezi", schemas.UNPAID),
            (2, "Spezi", schemas.UNPAID),
            (9, "Tee", schemas.UNPAID),
            (3, "Bier", schemas.UNPAID),
        ],
    )
