"""Registry ingest on small rows built here, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caregrid.functions.columns import clip_columns
from caregrid.operators import registry as R
from caregrid.operators.common import with_sequential_ids
from caregrid.sources.tables import REGISTRY_RESPONSES, REGISTRY_ROW_COLUMNS, REGISTRY_ROWS


def raw_rows(spark, rows):
    full = []
    for r in rows:
        base = {c: None for c in REGISTRY_ROW_COLUMNS}
        base.update({"entity_type_code": "2", "release_file": "npidata_pfile_20240101-20240131.csv"})
        base.update(r)
        full.append(tuple(base[c] for c in REGISTRY_ROW_COLUMNS))
    return spark.createDataFrame(full, REGISTRY_ROWS)


def test_repeated_facility_rows_are_kept_once(spark):
    rows = [
        {"npi": "1700000011", "org_name": "Harbor House", "taxonomy_code_3": "324500000X"},
        {"npi": "1700000011", "org_name": "Harbor House", "taxonomy_code_3": "324500000X"},
        # The same facility again with another name is another row.
        {"npi": "1700000011", "org_name": "Harbor House II", "taxonomy_code_3": "324500000X"},
        {"npi": "1700000029", "org_name": "Last slot", "taxonomy_code_15": "3245S0500X"},
        # Near misses: another code, lower case, a space, the letter O.
        {"npi": "1700000037", "taxonomy_code_1": "207Q00000X"},
        {"npi": "1700000045", "taxonomy_code_1": "324500000x"},
        {"npi": "1700000052", "taxonomy_code_1": " 324500000X"},
        {"npi": "1700000060", "taxonomy_code_1": "32450000OX"},
    ]
    kept = R.dedupe_rows(R.filter_by_taxonomy(raw_rows(spark, rows)), copies=None).collect()
    assert sorted(r.org_name for r in kept) == ["Harbor House", "Harbor House II", "Last slot"]


def test_no_target_code_gives_no_rows(spark):
    df = raw_rows(spark, [{"npi": "1", "taxonomy_code_1": "999999999X"}])
    assert R.filter_by_taxonomy(df).count() == 0


def test_official_name_joins_stripped_parts_and_is_null_when_empty(spark):
    df = raw_rows(spark, [
        {"npi": "1", "official_first": "John", "official_middle": "Q", "official_last": "Doe"},
        {"npi": "2"},
        {"npi": "3", "official_first": "\tAnn ", "official_middle": "  ", "official_last": "Lee"},
        {"npi": "4", "official_first": " ", "official_middle": "", "official_last": "\n"},
    ])
    got = {r.npi_number: r.authorized_official for r in R.normalize_csv(df).collect()}
    assert got == {"1": "John Q Doe", "2": None, "3": "Ann Lee", "4": None}


def test_clipping_cuts_only_the_listed_string_columns(spark):
    df = spark.createDataFrame([("1234567890123", "x" * 300, "y" * 300, 5)],
                               "npi_number string, city string, other string, n int")
    out = clip_columns(df, {**R.PROVIDER_WIDTHS, "n": 1}).first()
    assert (len(out.npi_number), len(out.city), len(out.other), out.n) == (10, 255, 300, 5)


def test_empty_strings_count_as_null_and_other_text_stays(spark):
    df = raw_rows(spark, [{"npi": "1", "org_name": "", "mail_city": "  Spaced  ", "mail_phone": ""}])
    r = R.normalize_csv(df).first()
    assert (r.organization_name, r.city, r.phone) == (None, "  Spaced  ", None)


def test_dates_parse_to_utc_midnight_or_null(spark):
    df = raw_rows(spark, [
        {"npi": "1", "org_name": "A", "last_update_date": "02/29/2024"},
        {"npi": "2", "org_name": "B", "last_update_date": "2024-03-05"},
        {"npi": "3", "org_name": "C", "last_update_date": "02/30/2024"},
        {"npi": "4", "org_name": "D", "last_update_date": "2024/03/05"},
        {"npi": "5", "org_name": "E", "last_update_date": ""},
    ])
    got = {r.npi_number: r.last_updated for r in R.validate_prospects(R.normalize_csv(df)).collect()}
    assert got == {"1": dt.datetime(2024, 2, 29), "2": dt.datetime(2024, 3, 5), "3": None, "4": None, "5": None}


def test_validation_yields_one_row_per_input_with_ordered_errors(spark):
    df = raw_rows(spark, [{"npi": None, "org_name": None}, {"npi": "1", "org_name": None}, {"npi": "2", "org_name": "X"}])
    rows = R.validate_prospects(R.normalize_csv(df)).collect()
    assert sorted((r.errors, r.valid) for r in rows) == [
        ([], True), (["missing_name"], False), (["missing_npi", "missing_name"], False)]


def test_latest_release_wins_per_npi(spark):
    df = raw_rows(spark, [
        {"npi": "1", "org_name": "Old", "taxonomy_code_1": "324500000X", "release_file": "npidata_pfile_20240101-20240131.csv"},
        {"npi": "1", "org_name": "New", "taxonomy_code_1": "324500000X", "release_file": "npidata_pfile_20240201-20240229.csv"},
        {"npi": "2", "org_name": "B", "taxonomy_code_1": "324500000X", "last_update_date": "01/01/2020"},
        {"npi": "2", "org_name": "A", "taxonomy_code_1": "324500000X"},
    ])
    got = {r.npi_number: r.organization_name for r in R.csv_prospects(df)["chosen"].collect()}
    assert got == {"1": "New", "2": "B"}


def api_result(number, basic=None, taxonomies=None, addresses=None):
    return {"number": number, "enumeration_type": "NPI-2", "basic": basic, "taxonomies": taxonomies or [],
            "addresses": addresses or []}


def test_api_results_flatten_with_preferences_and_defaults(spark):
    full = api_result("0987654321",
                      {"organization_name": "Rehab Center", "name": None, "last_updated": "2024-01-15",
                       "authorized_official_first_name": "John", "authorized_official_last_name": "Doe"},
                      [{"primary": False, "code": "111", "desc": "Other", "state": None, "license": None},
                       {"primary": True, "code": "324500000X", "desc": "Rehab", "state": None, "license": None}],
                      [{"address_purpose": "MAILING", "address_1": "PO Box 1", "city": "M", "state": "CA",
                        "postal_code": "00001", "telephone_number": "1"},
                       {"address_purpose": "LOCATION", "address_1": "1 Main St", "city": "Town", "state": "CA",
                        "postal_code": "90001", "telephone_number": "555"}])
    minimal = api_result("2", {"organization_name": "", "name": None, "last_updated": None,
                               "authorized_official_first_name": None, "authorized_official_last_name": None})
    no_basic = api_result("3")
    pages = spark.createDataFrame([("d", 0, dt.datetime(2024, 1, 1), [full, minimal, no_basic])], REGISTRY_RESPONSES)
    rows = {r.npi_number: r for r in R.normalize_api(R.cap_result_pages(pages)).collect()}
    a = rows["0987654321"]
    assert (a.organization_name, a.taxonomy_code, a.address, a.city, a.phone, a.authorized_official, a.last_updated) == \
        ("Rehab Center", "324500000X", "1 Main St", "Town", "555", "John Doe", "2024-01-15")
    b = rows["2"]
    assert (b.organization_name, b.taxonomy_code, b.address, b.city, b.state, b.postal_code, b.phone,
            b.authorized_official) == (None, None, "", "", "", "", "", None)
    assert rows["3"].organization_name is None
    assert [r.pos for r in sorted(rows.values(), key=lambda r: r.pos)] == [0, 1, 2]


def test_paging_rule_accepts_full_pages_then_the_first_short_one(spark):
    r = api_result("1")
    pages = [("full", s, dt.datetime(2024, 1, 1), [r] * 200) for s in range(0, 1200, 200)]
    pages += [("full", 1200, dt.datetime(2024, 1, 1), [r] * 10)]
    pages += [("short", 0, dt.datetime(2024, 1, 1), [r] * 200), ("short", 200, dt.datetime(2024, 1, 1), [r] * 3),
              ("short", 400, dt.datetime(2024, 1, 1), [r] * 200)]
    pages += [("gap", 0, dt.datetime(2024, 1, 1), [r] * 200), ("gap", 400, dt.datetime(2024, 1, 1), [r] * 200)]
    pages += [("empty", 0, dt.datetime(2024, 1, 1), []), ("nulls", 0, dt.datetime(2024, 1, 1), None)]
    pages += [("twice", 0, dt.datetime(2024, 1, 1), [r] * 5), ("twice", 0, dt.datetime(2024, 2, 1), [r] * 7)]
    df = spark.createDataFrame(pages, REGISTRY_RESPONSES)
    got = sorted((x.description, x.skip, x.n_results, x.hit_cap) for x in R.cap_result_pages(df).collect())
    assert got == sorted([("full", s, 200, True) for s in range(0, 1200, 200)] + [
        ("short", 0, 200, False), ("short", 200, 3, False), ("gap", 0, 200, False), ("twice", 0, 7, False)])


def test_sequential_ids_are_consecutive_whatever_the_partitioning(spark):
    df = spark.range(0, 1000).select(F.format_string("k%04d", (F.col("id") * 7919) % 1000).alias("k"))
    for parts in (1, 3, 8):
        ids = with_sequential_ids(df.repartition(parts), [F.col("k")], partitions=parts).orderBy("k").collect()
        assert [r.id for r in ids] == list(range(1, 1001))
        assert [r.k for r in ids] == sorted(r.k for r in ids)


def test_ingest_summary_of_empty_input_is_one_row_of_zeros(spark):
    empty = spark.createDataFrame([], REGISTRY_ROWS)
    row = R.ingest_summary(empty).first()
    assert tuple(row) == ("csv", 0, 0, 0, 0, 0, 0)


def test_missing_seed_headers_are_named_before_any_row_is_read(spark):
    from caregrid.operators.prospects import clean_seed
    df = spark.createDataFrame([("1", "A")], "npi_number string, organization_name string")
    with pytest.raises(ValueError, match="facility_name"):
        clean_seed(df)
