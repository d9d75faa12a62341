"""Streams end where the batch jobs end, also across micro-batches and a
restart; provider clusters equal a union-find over the same links."""

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from caregrid.operators import events as E
from caregrid.operators import maintenance as M
from caregrid.operators import prospects as P
from caregrid.operators import registry as R
from caregrid.plans.directory_jobs import load_directory
from caregrid.plans.prospect_jobs import provider_keys
from caregrid.sources.tables import read_registry_rows, read_table
from caregrid.streaming import changes_stream, events_stream


def split_into_files(spark, df, folder, name, parts):
    """Land a table as several files so a file stream sees several batches."""
    path = os.path.join(folder, f"{name}.parquet")
    df.repartition(parts).write.parquet(path)
    return path


def test_event_stream_appends_each_record_once_with_consecutive_ids(spark, sf01):
    work = tempfile.mkdtemp(prefix="events-test-")
    raw = read_table(spark, sf01, "hook_events")
    path = split_into_files(spark, raw, work, "hook_events", 3)
    src = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(path)
    events_stream.run_append_stream(spark, src, f"{work}/log", f"{work}/q", f"{work}/ckpt")
    log = spark.read.parquet(f"{work}/log").select("id", "raw_id", "batch_id").collect()
    ids = sorted(r.id for r in log)
    assert ids == list(range(1, len(ids) + 1))
    assert len({r.raw_id for r in log}) == len(log)
    assert {r.raw_id for r in log} == {r.raw_id for r in E.event_log(raw).select("raw_id").collect()}
    assert len({r.batch_id for r in log}) > 1
    src = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(path)
    events_stream.run_append_stream(spark, src, f"{work}/log", f"{work}/q", f"{work}/ckpt")
    assert spark.read.parquet(f"{work}/log").count() == len(log)


def test_event_stream_in_one_batch_equals_the_batch_log(spark, sf01):
    work = tempfile.mkdtemp(prefix="events-one-")
    raw = read_table(spark, sf01, "hook_events")
    path = split_into_files(spark, raw, work, "hook_events", 1)
    src = spark.readStream.schema(raw.schema).parquet(path)
    events_stream.run_append_stream(spark, src, f"{work}/log", f"{work}/q", f"{work}/ckpt")
    log = {r.raw_id: r.id for r in spark.read.parquet(f"{work}/log").collect()}
    assert log == {r.raw_id: r.id for r in E.event_log(raw).collect()}


def test_event_ids_follow_arrival_for_any_split_into_files_and_a_restart(spark, sf01):
    raw = read_table(spark, sf01, "hook_events")
    want = {r.raw_id: r.id for r in E.event_log(raw).collect()}
    for lateness in (None, dt.timedelta(days=1000)):
        work = tempfile.mkdtemp(prefix="events-order-")
        path = split_into_files(spark, raw.orderBy(F.rand(5)), work, "hook_events", 3)
        log, later = f"{work}/log", f"{work}/later"
        os.makedirs(later)
        moved = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))[1:]
        for f in moved:
            shutil.move(os.path.join(path, f), os.path.join(later, f))
        for close in (False, True):
            src = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(path)
            events_stream.run_append_stream(spark, src, log, f"{work}/q", f"{work}/ckpt", lateness, close)
            for f in moved if not close else []:
                shutil.move(os.path.join(later, f), os.path.join(path, f))
        events_stream.close_log(spark, log)
        assert {r.raw_id: r.id for r in spark.read.parquet(log).collect()} == want


def test_event_ids_follow_arrival_when_records_are_late_within_the_allowance(spark):
    # Made-up hook records: each batch holds some that arrived before those of the batch ahead of it.
    work = tempfile.mkdtemp(prefix="events-late-")
    hours = [[0, 1, 5], [3, 4, 9, 5], [8, 7, 20], [19]]
    start = dt.datetime(2025, 1, 1)
    for i, batch in enumerate(hours):
        rows = [(f"r{h:02}", "s", "a", "agent_start", start, start + dt.timedelta(hours=h)) for h in batch]
        df = spark.createDataFrame(rows, "raw_id string, session_name string, agent_name string, hook string, "
                                         "occurred_at timestamp, received_at timestamp")
        for c in ("tool_name", "tool_call_id", "tool_arguments", "text", "to_agent"):
            df = df.withColumn(c, F.lit(None).cast("string"))
        for c in ("requests", "input_tokens", "output_tokens", "total_tokens"):
            df = df.withColumn(c, F.lit(None).cast("bigint"))
        for _ in range(2):  # a batch that is tried again replaces its own rows
            events_stream.append_batch(spark, df, i, f"{work}/log", f"{work}/q", lateness=dt.timedelta(hours=3))
    assert spark.read.parquet(f"{work}/log").count() == 8
    events_stream.close_log(spark, f"{work}/log")
    got = [r.raw_id for r in spark.read.parquet(f"{work}/log").orderBy("id").collect()]
    assert got == [f"r{h:02}" for h in sorted({h for b in hours for h in b})]


def test_change_stream_equals_batch_application(spark, sf01):
    work = tempfile.mkdtemp(prefix="changes-test-")
    changes = read_table(spark, sf01, "directory_changes")
    path = split_into_files(spark, changes.orderBy(F.rand(7)), work, "directory_changes", 3)
    src = spark.readStream.schema(changes.schema).option("maxFilesPerTrigger", 1).parquet(path)
    changes_stream.run_change_stream(spark, src, f"{work}/log", f"{work}/ckpt")
    d = load_directory(spark, sf01)
    streamed = changes_stream.apply_landed(spark, d, f"{work}/log")["summary"]
    batch = M.apply_changes(d, changes)["summary"]
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)


def test_provider_clusters_equal_a_union_find(spark, sf01):
    prospects = R.csv_prospects(read_registry_rows(spark, sf01))["chosen"]
    keys = provider_keys(prospects)
    labels = {r.npi_number: r.label for r in P.cluster_by_shared_keys(prospects, "npi_number", keys).collect()}
    parent = {n: n for n in labels}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for r in keys.collect():
        by_key.setdefault(r.key, []).append(r.npi_number)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in labels:
        groups.setdefault(find(n), []).append(n)
    expected = {n: min(ms) for ms in groups.values() for n in ms}
    assert labels == expected
    assert any(len(ms) > 1 for ms in groups.values())


def test_clusters_of_a_long_chain_match_union_find(spark):
    # A chain of 200 nodes where each neighbour pair shares one key, a hub key
    # shared by ten nodes, isolated nodes and a repeated membership row.
    chain = [(f"n{i:04d}", f"k{i}") for i in range(200)] + [(f"n{i + 1:04d}", f"k{i}") for i in range(199)]
    hub = [(f"h{i:02d}", "hub") for i in range(10)]
    rows = chain + hub + [("n0005", "k5")]
    nodes = sorted({n for n, _ in rows} | {"solo1", "solo2"})
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_key = {}
    for n, k in rows:
        by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    want = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}

    node_df = spark.createDataFrame([(n,) for n in nodes], "npi_number string")
    key_df = spark.createDataFrame(rows, "npi_number string, key string")
    got = {r.npi_number: r.label for r in P.cluster_by_shared_keys(node_df, "npi_number", key_df).collect()}
    assert got == want
