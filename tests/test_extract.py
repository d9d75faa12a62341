"""Page extraction: campuses get their own details; the anchored city/state/ZIP pattern finds what the plain
leftmost search finds, on random text with long runs of letters."""

import json
import random
import re
import time

import regex
from pyspark.sql import functions as F

from caregrid.operators import extract as E

# The plain form: any letter may start the city.
PLAIN = regex.compile(r"([\p{L}][\p{L} .'-]*),\s*([A-Z]{2})\s+(\d{5}(?:-\d{4})?)")


def test_city_state_zip_matches_the_plain_leftmost_search(spark):
    rnd = random.Random(5)
    alphabet = "abZé .'-,0123456789 CATX\n<>"
    texts = []
    for _ in range(3000):
        t = "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 40)))
        if rnd.random() < 0.5:
            t += rnd.choice(["Austin, TX 78701", " .Élan-Ville, CA 90210-1234", "x,CA 12345", "Dallas ,TX  75001"])
            t += "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 10)))
        texts.append(t)
    texts.append("word " * 400 + "Springfield, IL 62701")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, body string")
    got = {r.i: (r.c, r.s, r.z) for r in df.select(
        "i", *[F.regexp_extract("body", E._CITY_STATE_ZIP, g).alias(n) for g, n in ((1, "c"), (2, "s"), (3, "z"))]
    ).collect()}
    for i, t in enumerate(texts):
        m = PLAIN.search(t)
        assert got[i] == (m.groups() if m else ("", "", "")), t


def test_phrases_match_as_a_plain_search_does(spark):
    rnd = random.Random(3)
    phrases = ["ab", "a b", "A-b", "(a", "b)", "(a b)", " a", "é a", "b a b", "--", "a"]
    texts = ["".join(rnd.choice("aabbé ()-") for _ in range(rnd.randint(0, 14))) for _ in range(600)]
    pages = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)] + [("null", None)], "npi string, body string")
    lexicon = spark.createDataFrame([(x,) for x in [*phrases, None]], "phrase string")
    got = {(r.npi, r.phrase) for r in E.phrase_matches(pages, lexicon).collect()}
    assert got == {(str(i), x) for i, t in enumerate(texts) for x in phrases if x != "--"
                   and re.search(rf"(?<![^\W_]){re.escape(x.lower())}(?![^\W_])", t)}


def test_a_long_page_is_not_compared_word_by_word(spark):
    """Made-up page of 100,000 different words; comparing all pairs of them takes minutes."""
    page = spark.createDataFrame([("1", " ".join(f"w{i}" for i in range(100_000)))], "npi string, body string")
    lexicon = spark.createDataFrame([("w99998 w99999",), ("w7 w9",)], "phrase string")
    begun = time.monotonic()
    assert [r.phrase for r in E.phrase_matches(page, lexicon).collect()] == ["w99998 w99999"]
    assert time.monotonic() - begun < 30


# Made-up location pages.
TWO_CAMPUSES = """<h1>Cedar Hollow</h1><p>Call (512) 555-0101.</p><address>1 Oak St<br>Austin, TX 78701</address>
<p>24 detox beds, 60 beds. Walk-ins welcome. Write to A@cedar.example</p><p>%s</p>
<p>No walk-ins. 24-hour nursing. Visiting hours: Sat 9-11</p><p>Call 713-555-0102</p><address>2 Elm St<br>Houston, TX 77002</address>
<address class="x">3 Fir St<br>Dallas, TX 75001<br>214-555-0103</address>""" % ("filler " * 40)


def test_each_address_of_a_page_gets_its_own_details(spark):
    pages = spark.createDataFrame([
        ("1", "u1", TWO_CAMPUSES), ("1", "u2", "<address>1 OAK  St<br>Austin, TX 78701</address>"), ("2", "u3", "no address, 555-555-0000"),
        ("3", "u4", "<p>(512) 555-0199</p><address>5 Ash St</address><address>6 Ash St</address>"), ("4", "u5", ""), ("5", "u6", None)],
        "npi string, url string, body string")
    got = {r.street.lower(): r for r in E.extract_campuses(pages).collect()}
    assert len(got) == 5
    austin, houston, dallas = got["1 oak  st"] if "1 oak  st" in got else got["1 oak st"], got["2 elm st"], got["3 fir st"]
    assert (austin.phone, austin.email, austin.bedsDetox, austin.bedsTotal, austin.acceptsWalkIns, austin.hasTwentyFourHourNursing) == (
        "(512) 555-0101", "a@cedar.example", 24, 60, True, None)
    assert (houston.phone, houston.acceptsWalkIns, houston.hasTwentyFourHourNursing, houston.visitingHours, houston.bedsTotal) == (
        "713-555-0102", False, True, "Sat 9-11", None)
    assert (dallas.phone, dallas.city, dallas.acceptsWalkIns) == ("214-555-0103", "Dallas", None)
    assert got["5 ash st"].phone == got["6 ash st"].phone == "(512) 555-0199"
