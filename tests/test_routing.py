from tallyhouse import ContactGroups, schemas
from tallyhouse.operators.guests import guest_contacts
from tallyhouse.operators.routing import build_billing_directory, route_payers
from tallyhouse.plans.contacts import UNKNOWN_GROUPS, prepare_contacts
from tallyhouse.plans.onboarding import emit_guest_contacts
from tests.builders import make_contact, make_df, names, person
from tests.compare import assert_same_rows

PAYERS_SCHEMA = "first_name string, last_name string"


def run_routing(spark, payers, roster, contacts, **options):
    directory_df = build_billing_directory(
        make_df(spark, roster, schemas.ROSTER_SCHEMA),
        make_df(spark, contacts, schemas.CONTACTS_SCHEMA),
        **options,
    )
    return route_payers(make_df(spark, map(names, payers), PAYERS_SCHEMA), directory_df)


def test_assigns_expected_route_to_each_payer(spark):
    roster = [
        *[person("Listed Twice")] * 2,
        person("Leading Zero", " 01067.0"),
        person("Lost Zero", "1067"),
        person("No Postcode", None),
        person("Two Homes", "10115"),
        *map(person, ["Two Homes", "Two Groups", "No Groups", "A Firm", "Also Former"]),
    ]
    contacts = [
        make_contact(1, "Listed Twice"),
        make_contact(2, "Leading Zero", "01067", ["guest"]),
        make_contact(3, "Lost Zero", "01067"),
        make_contact(4, "No Postcode", None),
        make_contact(5, "Two Homes"),
        make_contact(6, "Two Homes", "10115"),
        make_contact(7, "Two Groups", groups=["member", "guest"]),
        make_contact(8, "No Groups", groups=None),
        make_contact(9, "A Firm", groups=["member", "company"]),
        make_contact(10, "Also Former", groups=["former"]),
        make_contact(11, "Also Former"),
        make_contact(12, "Not Listed"),
    ]
    expected = {
        "Listed Twice": ("billable", 1),
        "Leading Zero": ("billable", 2),
        "Also Former": ("billable", 11),
        "Two Homes": ("ambiguous", None),
        "Two Groups": ("unknown_group", None),
        "No Groups": ("unknown_group", None),
        "Lost Zero": ("unmatched", None),
        "No Postcode": ("unmatched", None),
        "A Firm": ("unmatched", None),
        "Not Listed": ("unmatched", None),
        "listed Twice": ("unmatched", None),
    }
    actual = {
        f"{row.first_name} {row.last_name}": (row.route, row.contact_id)
        for row in run_routing(spark, expected, roster, contacts).collect()
    }
    assert actual == expected


def test_group_ids_are_configurable(spark):
    contacts = [make_contact(1, groups=["17"]), make_contact(2, groups=["member"])]
    routed_df = run_routing(
        spark, ["Anna Adler"], [person()], contacts, groups=ContactGroups(member="17")
    )
    assert routed_df.first().contact_id == 1


def test_reports_contacts_with_unknown_groups(spark, store):
    contacts = [
        make_contact(1),
        make_contact(2, groups=["board"]),
        make_contact(3, groups=["company"]),
    ]
    outputs = prepare_contacts(
        store, "run", make_df(spark, contacts, schemas.CONTACTS_SCHEMA)
    )
    assert_same_rows(outputs[UNKNOWN_GROUPS], [(2, "Anna", "Adler", ["board"])])


def test_emits_guest_once_and_only_if_roster_entry_is_unambiguous(
    spark, store, tmp_path
):
    roster = [
        *[person("Kim Neu")] * 2,
        person("Sam Zwei"),
        person("Sam Zwei", email=""),
    ]
    routed_df = run_routing(spark, ["Kim Neu", "Sam Zwei", "Not Listed"], roster, [])
    guests_df = guest_contacts(routed_df, make_df(spark, roster, schemas.ROSTER_SCHEMA))

    (guest,) = emit_guest_contacts(store, "first", guests_df, dry_run=True).collect()
    assert (guest.last_name, guest.street, guest.primary_email) == ("Neu", "", None)
    assert not list(tmp_path.iterdir())

    assert emit_guest_contacts(store, "first", guests_df).collect() == [guest]
    assert emit_guest_contacts(store, "second", guests_df).isEmpty()
