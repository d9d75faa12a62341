"""Release files with columns in different orders, read by their headers. All rows are made up for the test."""

import csv

import pytest

from caregrid.sources.releases import RELEASE_HEADERS, read_registry_csv

HEADERS = list(RELEASE_HEADERS.values())


def write(path, headers, rows):
    with path.open("w", newline="") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(headers)
        writer.writerows([row.get(header, "") for header in headers] for row in rows)


def test_columns_are_found_by_header_in_any_order(spark, tmp_path):
    row = {"NPI": "0012345678", "Provider Organization Name (Legal Business Name)": ' "Fir, Elm" \\', "Entity Type Code": "2",
           "Healthcare Provider Taxonomy Code_3": "324500000X"}
    write(tmp_path / "a.csv", HEADERS, [row, row])
    fewer = [h for h in reversed(HEADERS) if h != "Healthcare Provider Taxonomy Code_3"]
    write(tmp_path / "b.csv", ["Other", *fewer], [row | {"Other": "x"}])
    found = sorted(read_registry_csv(spark, str(tmp_path)).collect(), key=lambda r: r.release_file)
    assert [(r.release_file, r.npi, r.org_name, r.taxonomy_code_3, r.mail_city) for r in found] == [
        ("a.csv", "0012345678", ' "Fir, Elm" \\', "324500000X", None)] * 2 + [("b.csv", "0012345678", ' "Fir, Elm" \\', None, None)]


def test_a_missing_header_fails_by_name(spark, tmp_path):
    write(tmp_path / "a.csv", HEADERS, [])
    write(tmp_path / "b.csv", [h for h in HEADERS if h != "Last Update Date"], [])
    with pytest.raises(ValueError, match=r"b\.csv has no column Last Update Date"):
        read_registry_csv(spark, str(tmp_path))
