"""Tests for parsing and upserting the contact feed. The malformed payloads are synthetic."""

from datetime import datetime

from tallyhouse import schemas
from tallyhouse.plans.contacts import CONTACTS, QUARANTINE, refresh_contacts
from tallyhouse.sources.contact_feed import parse_contact_feed
from tests.builders import make_contact, make_feed_record, make_df
from tests.compare import assert_same_rows

NOON = datetime(2024, 12, 10, 12)


def parse(spark, *payloads):
    rows = [(record_id, 1, NOON, payload) for record_id, payload in enumerate(payloads)]
    return (
        parse_contact_feed(make_df(spark, rows, schemas.CONTACT_FEED_SCHEMA))
        .sort("record_id")
        .collect()
    )


def test_payload_must_be_single_json_object_with_name(spark):
    records = parse(
        spark,
        None,
        "",
        "null",
        "<html>Wartung</html>",
        '{"detail": "later", "city": "Ort"}',
        '{"firstName": null}',
        '{"FirstName": "A"}',
        '{"firstName": "A"',
        '{"firstName": "A", "contactDetailsGroups": ["x"',
        '{"firstName": "A"} and more',
        '{"firstName": "A"}, {"firstName": "B"}',
        '{"firstName": "A"}]',
        '{"firstName": "A"},{}]',
        '{"firstName": "A"}, null]',
        '[{"firstName": "A"}]',
        "{'firstName': 'A'}",
    )
    for record in records:
        assert not record.usable, record.payload
        assert {record[name] for name in schemas.CONTACT_FIELDS} == {None}


def test_unescapes_fields_and_extracts_group_ids_from_links(spark):
    full, minimal = parse(
        spark,
        '{"familyName": " Gro\\u00df", "zip": 1067, "methodOfPayment": 2, "extra": {"a": [1]},'
        ' "contactDetailsGroups": ["a/b/guest", "plain", null, "a/", "a/b/guest"]}',
        ' {"firstName": "", "contactDetailsGroups": []}\n',
    )
    assert (full.last_name, full.postcode, full.payment_method) == (" Groß", "1067", 2)
    assert full.group_ids == ["guest", "plain", None, "", "guest"]
    assert (
        minimal.usable,
        minimal.first_name,
        minimal.last_name,
        minimal.group_ids,
    ) == (True, "", None, [])


def test_refresh_upserts_all_fields_from_latest_valid_record(spark, store):
    snapshot = make_df(
        spark,
        [make_contact(1, city="Ort"), make_contact(2), make_contact(3)],
        schemas.CONTACTS_SCHEMA,
    )
    rows = [
        make_feed_record(9, 1, hour=1, familyName="Old"),
        make_feed_record(1, 1, hour=2, familyName="Tied"),
        *[make_feed_record(2, 1, hour=2, familyName="New")] * 2,
        (3, 1, NOON, "<html>"),
        make_feed_record(4, 2, familyName="Adler", zip="80331"),
        make_feed_record(5, 4, familyName="Neu"),
    ]
    feed = make_df(spark, rows, schemas.CONTACT_FEED_SCHEMA)
    first_run = refresh_contacts(store, "first", snapshot, feed)

    assert_same_rows(
        first_run[CONTACTS].select("contact_id", "last_name", "city", "action"),
        [
            (1, "New", None, "updated"),
            (2, "Adler", None, "unchanged"),
            (3, "Adler", None, "unchanged"),
            (4, "Neu", None, "inserted"),
        ],
    )
    assert_same_rows(first_run[QUARANTINE], [(3, 1, NOON, "<html>")])

    refresh_contacts(store, "second", store.read(CONTACTS), feed)
    assert_same_rows(
        store.read(CONTACTS).drop("action"), first_run[CONTACTS].drop("action")
    )
