"""Latest fetches without bodies, and bodies attached afterwards only to the
rows that need them."""

import datetime as dt

import pytest

from caregrid.operators import web as W

FETCHES = "fetch_id bigint, url string, status int, content_type string, body string, fetched_at timestamp"


def fetches(spark):
    # Made-up fetches for this test: a URL refetched with a failure, an empty
    # body, and two fetches of one URL at the same time (the larger id wins).
    t = dt.datetime(2025, 1, 1)
    rows = [
        (1, "https://a.example/", 200, "text/html", "<h1>A</h1>", t),
        (2, "https://a.example/", 500, "text/html", None, t + dt.timedelta(hours=1)),
        (3, "https://b.example/", 200, "text/html", "", t),
        (4, "https://c.example/", 200, "text/html", "<p>old</p>", t),
        (5, "https://c.example/", 200, "text/html", "<p>new</p>", t),
    ]
    return spark.createDataFrame(rows, FETCHES)


def test_latest_fetch_is_chosen_without_bodies(spark):
    latest = {r.url: r for r in W.latest_fetches(fetches(spark)).collect()}
    assert "body" not in W.latest_fetches(fetches(spark)).columns
    assert (latest["https://a.example/"].fetch_id, latest["https://a.example/"].ok) == (2, False)
    assert (latest["https://b.example/"].ok, latest["https://c.example/"].fetch_id) == (False, 5)
    assert latest["https://c.example/"].n_fetches == 2 and latest["https://c.example/"].ok


def test_bodies_are_attached_by_fetch_id(spark):
    f = fetches(spark)
    rows = spark.createDataFrame([("x", 5), ("y", 1), ("z", None), ("w", 99)], "tag string, fetch_id bigint")
    got = {r.tag: r.body for r in W.with_bodies(rows, f).collect()}
    assert got == {"x": "<p>new</p>", "y": "<h1>A</h1>", "z": None, "w": None}
    carried = spark.createDataFrame([("x", 5, "kept")], "tag string, fetch_id bigint, body string")
    assert W.with_bodies(carried, None).collect()[0].body == "kept"
    with pytest.raises(ValueError):
        W.with_bodies(rows, None)
