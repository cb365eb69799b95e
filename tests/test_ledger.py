import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.algorithms.skew import hot_keys
from tallyhouse.audits.ledger import blanked_placeholders
from tallyhouse.operators.charges import DRINKS
from tallyhouse.operators.ledger import (
    deduplicate_ledger,
    distinct_keys,
    join_on_key,
    open_rows,
    row_key,
)
from tallyhouse.plans.ledger import LEDGER, append_ledger, compact_ledger, import_ledger
from tallyhouse.queries.common import ClubDataset
from tallyhouse.schemas import PAID, InputError
from tests.builders import make_df, purchase
from tests.compare import assert_same_rows


def purchases(spark, *rows):
    return make_df(spark, rows, schemas.PURCHASES_SCHEMA)


def test_open_rows_excludes_all_ledger_matches_and_keeps_unbilled_duplicates(spark):
    billed = purchase(note=None)
    unbilled = purchase(note="x")
    export_df = purchases(
        spark, billed, billed, unbilled, unbilled, purchase(note="y", paid_status=PAID)
    )
    assert_same_rows(
        open_rows(export_df, purchases(spark, billed)), [unbilled, unbilled]
    )


def test_numbers_compare_by_value_and_all_other_text_exactly(spark):
    matched = [purchase(quantity="2"), purchase(quantity=" +02.00")]
    unmatched = [purchase(quantity="2,0"), purchase(quantity="2", at="2.11.2024 18:00")]
    ledger_df = purchases(spark, purchase(quantity="2.0"))
    assert_same_rows(
        open_rows(purchases(spark, *matched, *unmatched), ledger_df), unmatched
    )


def test_ledger_with_typed_columns_still_matches(spark):
    export_df = purchases(spark, purchase(quantity="2"))
    ledger_df = export_df.withColumn(
        "quantity_text", F.col("quantity_text").cast("double")
    )
    assert open_rows(export_df, ledger_df).isEmpty()


def test_extra_columns_are_included_in_join_key(spark):
    def make_till_df(till):
        return purchases(spark, purchase()).withColumn("Kasse Nr.", F.lit(till))

    assert_same_rows(
        open_rows(make_till_df("A").union(make_till_df("B")), make_till_df("A")),
        make_till_df("B"),
    )


def test_rejects_ledger_missing_export_columns(spark):
    export_df = purchases(spark, purchase())
    with pytest.raises(
        InputError, match="the ledger lacks required columns: product, note"
    ):
        open_rows(export_df, export_df.drop("note", "product"))


def test_rejects_export_with_reserved_column_name(spark):
    export_df = purchases(spark, purchase()).withColumn("Reason", F.lit("x"))
    with pytest.raises(InputError, match="reserved names: Reason"):
        DRINKS.open_rows(export_df, export_df)


def test_custom_join_key_ignores_changes_to_non_key_columns(spark):
    export_df = purchases(
        spark, purchase(price="3,00"), purchase(at="03.11.2024 18:00")
    )
    open_df = open_rows(
        export_df, purchases(spark, purchase()), [*schemas.PAYER_KEY, "purchased_at"]
    )
    assert_same_rows(open_df, [purchase(at="03.11.2024 18:00")])


def test_small_input_prefilters_large_ledger_with_semi_join(spark, capsys):
    billed = purchase(note="7")
    unbilled = purchase(note="x")
    export_df = purchases(spark, billed, unbilled, unbilled)
    join_key = row_key(*export_df.columns)
    ledger_df = distinct_keys(
        purchases(spark, *(purchase(note=f"{n}.0") for n in range(500))), join_key
    )
    open_df = join_on_key(export_df, ledger_df, join_key, "left_anti", large_bytes=0)

    assert_same_rows(open_df, [unbilled, unbilled])
    open_df.explain()
    assert "LeftSemi, BuildRight" in capsys.readouterr().out


def test_open_rows_shuffles_each_side_once_and_omits_export_keys(spark, capsys):
    open_df = open_rows(
        purchases(spark, purchase()), purchases(spark, purchase(note="x"))
    )
    open_df.explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    columns = sorted(re.findall(r"(\w+)#", line) for line in shuffle_inputs)
    assert columns == [["_packed", "_verbatim"], ["_row_key"]]


@pytest.mark.parametrize("is_hot", [False, True], ids=["plain", "salted"])
def test_open_rows_preserves_values_byte_for_byte(spark, monkeypatch, is_hot):
    if is_hot:
        monkeypatch.setattr(
            "tallyhouse.operators.ledger.hot_keys", partial(hot_keys, min_rows=1)
        )
    # Synthetic notes, some of which are deliberately invalid UTF-8.
    notes = [
        None,
        b"",
        b" ",
        b"+02.0",
        "ÿþ🎾".encode(),
        b"\0",
        b"a\xffb",
        b"\xfe",
        b"\xc3",
    ]
    extras_df = make_df(
        spark, [(note, 7) for note in [*notes, b"billed"] * 10], "note binary, till int"
    )
    export_df = purchases(
        spark, purchase(first_name=""), purchase(first_name=None, quantity="2.0")
    )
    export_df = (
        export_df.drop("note")
        .crossJoin(extras_df)
        .withColumn("note", F.col("note").cast("string"))
    )
    is_billed = F.col("note").eqNullSafe("billed")

    actual_df = open_rows(export_df, export_df.filter(is_billed))
    expected_df = export_df.filter(~is_billed)
    assert actual_df.dtypes == export_df.dtypes
    assert_same_rows(
        *(df.withColumn("note", F.hex("note")) for df in (actual_df, expected_df))
    )


def test_detects_placeholders_blanked_in_ledger(spark):
    blanked = purchase(note="NA")
    unbilled = purchase(product="Tee", note="NA")
    actual_df = blanked_placeholders(
        purchases(spark, blanked, unbilled), purchases(spark, purchase())
    )
    assert_same_rows(
        actual_df, [blanked | {"was_billed": True}, unbilled | {"was_billed": False}]
    )


def test_deduplicated_ledger_excludes_the_same_purchases(spark, small_tables):
    club = ClubDataset(spark, small_tables)
    deduplicated_df = deduplicate_ledger(club.purchase_ledger)
    assert_same_rows(
        open_rows(club.purchases, deduplicated_df),
        open_rows(club.purchases, club.purchase_ledger),
    )
    assert_same_rows(deduplicate_ledger(deduplicated_df), deduplicated_df)


def test_append_preserves_history_and_is_idempotent(spark, small_tables, store):
    club = ClubDataset(spark, small_tables)
    history_df = import_ledger(store, "import", club.purchase_ledger)
    appended_df = append_ledger(store, "first", club.purchases, club.directory)

    assert not appended_df.isEmpty()
    assert append_ledger(store, "second", club.purchases, club.directory).isEmpty()
    assert set(history_df.inputFiles()) < set(store.read(LEDGER).inputFiles())
    assert_same_rows(store.read(LEDGER), club.purchase_ledger.union(appended_df))


def test_compaction_replaces_stored_ledger(spark, store):
    rows = [
        purchase(quantity="2.0"),
        purchase(quantity="2"),
        purchase(paid_status=PAID),
    ]
    original_df = import_ledger(store, "import", purchases(spark, *rows))
    compact_ledger(store, "compact")

    assert_same_rows(store.read(LEDGER), [purchase(quantity="2", copies=2)])
    assert_same_rows(original_df, rows)
    with pytest.raises(InputError, match="note"):
        compact_ledger(store, "incomplete", original_df.drop("note"))
