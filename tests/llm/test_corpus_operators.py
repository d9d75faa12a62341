"""Corpus operators on small texts made up for the tests, against plain Python, round trips and held-out texts."""

import gzip
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caregrid.llm import classlm, jaccard, languages, matrices, mixing, neighbours, packing, products, reputation, warc
from caregrid.llm.tokenizer import text_encoder, tokenizer_definition

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sentence(rnd, words, n):
    return " ".join(rnd.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Two languages, near copies, repeated rows, and texts that are null, blank, short and very long."""
    rnd = random.Random(5)
    english = ["the", "house", "with", "thing", "river", "other", "where", "shower", "that", "Harbor,", "is"]
    german = ["der", "schön", "nicht", "straße", "über", "auch", "Schiff.", "und", "größe", "zwischen"]
    found = []
    for i in range(60):
        lang = "en" if i % 3 else "de"
        found.append((i, sentence(rnd, english if lang == "en" else german, rnd.randint(8, 120)), lang, f"s{i % 4}", 1, "x"))
    for i in range(60, 70):
        words = found[i - 60][1].split(" ")
        found.append((i, " ".join(["changed", *words[1:]]), None, "s1", 1, "x"))
    found += [(70, None, "en", None, None, None), (71, "", "en", "s0", 0, "x"), (72, " \t\n", None, "s0", 3, "x"),
              (73, "one", "en", "s2", 3, "x"), (74, sentence(rnd, english, 6000), "en", "s3", 1, "x"),
              (75, "123 ... 日", "en", "s3", 1, "x"), found[5], found[5]]
    return found


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def ids_of(tokenizer_file, text):
    return Tokenizer.from_file(tokenizer_file).encode(text or "", add_special_tokens=False).ids + [0]


def test_words_get_the_ids_of_the_whole_text(tokenizer_file):
    texts = ["don't  stop", "á ́b", "x<|endoftext|>y", "İstanbul ΣΑΣ\tq\x1cz w\x85k", "1234.5 %%%", "É,é.", "a.b,", ""]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encode = text_encoder(tokenizer_definition(tokenizer_file))
    for text, ids in zip(texts, encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_matrices_give_back_every_document(docs, rows, tokenizer_file):
    packed = matrices.token_matrices(docs, tokenizer_file, n_columns=64, n_rows=4)
    for row in packed.collect():
        positions = np.frombuffer(row.position_ids, "<u2")
        assert (positions[row.cu_seqlens[:-1]] == 0).all() and row.cu_seqlens[-1] == row.n_rows * 64
    found = defaultdict(list)
    for row in matrices.documents_of(packed).collect():
        found[row.doc_id].append((row.start, row.ids))
    for doc_id, text, *_ in rows:
        own = sorted(found[doc_id])
        times = 3 if doc_id == 5 else 1
        assert [i for _, ids in own[::times] for i in ids] == ids_of(tokenizer_file, text)


def test_best_fit_takes_the_fullest_sequence():
    packed = matrices.best_fit_decreasing(np.array([6, 5, 4, 3, 2]), 10)
    assert sorted(sorted(x) for x in packed) == [[0, 2], [1, 3, 4]]


@pytest.mark.parametrize("capacity", [7, 50])
def test_plans_place_every_piece_once(capacity):
    rnd = random.Random(capacity)
    for _ in range(60):
        counts = Counter(rnd.choices(range(1, capacity + 1), k=rnd.randint(0, 80)))
        places, filled = defaultdict(list), defaultdict(list)
        for length, start, end, sequence, offset in packing.plan_sequences(counts, capacity, groups=4):
            for i in range(end - start):
                places[length].append(start + i)
                filled[sequence + i].append((offset, length))
        assert {k: sorted(v) for k, v in places.items()} == {k: list(range(n)) for k, n in counts.items()}
        for held in filled.values():
            at = 0
            for offset, length in sorted(held):
                assert offset == at
                at += length
            assert at <= capacity


def test_packed_pieces_cover_every_document(docs, rows, tokenizer_file):
    found = packing.pack_documents(docs, tokenizer_file, capacity=128).collect()
    lengths = Counter()
    for row in found:
        lengths[row.doc_id] += row.length
        assert row.start == row.piece * 128 and row.offset + row.length <= 128
    expected = Counter()
    for doc_id, text, *_ in rows:
        expected[doc_id] += len(ids_of(tokenizer_file, text))
    assert lengths == expected


def test_targets_stop_at_three_times_a_source():
    assert mixing.target_sizes([10, 100, 100], [1, 2, 3]) == [30.0, 72.0, 108.0]
    assert mixing.target_sizes([0, 0], [1, 2]) == [0.0, 0.0]


def test_mixtures_meet_their_targets(docs, rows):
    found = mixing.mix_sources(docs).collect()
    assert len(found) == len(rows)
    assert sorted(found) == sorted(mixing.mix_sources(docs.repartition(7)).collect())
    taken, largest, target = Counter(), Counter(), {}
    for row in found:
        taken[row.source] += row.copies * row.size
        largest[row.source] = max(largest[row.source], row.size)
        target[row.source] = row.target
        assert row.copies <= 3
    assert all(abs(taken[source] - target[source]) <= largest[source] for source in target)
    repeated = mixing.repeat_documents(docs, mixing.mix_sources(docs))
    assert repeated.columns == docs.columns
    # Rows that repeat an id are all taken as often as the luckiest.
    assert repeated.where("doc_id <> 5").count() == sum(row.copies for row in found if row.doc_id != 5)


def similar(rows, n=5, threshold=0.8):
    """Links by comparing every pair of texts."""
    sets = []
    for _, text, *_ in rows:
        words = WORD.findall(text or "")
        sets.append({tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, min(len(words), 1)))})
    return [sum(bool(a) and i != j and len(a & b) >= threshold * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]


@pytest.mark.parametrize("part", [1024, 3])
def test_near_duplicates_match_all_pairs(docs, rows, part, monkeypatch):
    monkeypatch.setattr(jaccard, "PART", part)
    found = jaccard.near_duplicates(docs).collect()
    assert sorted((row.doc_id, row.links) for row in found) == sorted(
        (row[0], links) for row, links in zip(rows, similar(rows), strict=True))


def test_least_matches_drop_only_unlikely_pairs():
    for n, least in jaccard.least_matches(0.8, 1e-5):
        assert 0 < least < 0.8 * n


def test_viterbi_finds_the_best_path():
    rng, penalty = np.random.default_rng(0), 1.5
    scores = rng.normal(size=(300, 3)).astype(np.float32)
    path = languages.language_spans(scores, np.array([0, 0, 300]), penalty)
    best = scores[0].astype(float)
    for row in scores[1:]:
        best = np.maximum(best, best.max() - penalty) + row
    own = scores[np.arange(300), path].sum() - penalty * (np.diff(path) != 0).sum()
    assert abs(own - best.max()) < 1e-2


def test_languages_of_texts_and_spans(docs):
    model = languages.learn_languages(docs)
    found = {row.doc_id: row for row in languages.identify_languages(docs, model, "doc_id", "lang").collect()}
    assert all(found[i].lang_pred == found[i].lang for i in range(60))
    assert [(found[i].lang_pred, found[i].score) for i in (70, 71, 72)] == [("und", 0.0)] * 3
    assert found[75].score == 0
    text = "the house with that river where nicht über der straße auch und schön"
    spans = languages.label_texts([text], model, 12.0)["spans"][0]
    assert [span["lang"] for span in spans] == ["en", "de"] and text[spans[1]["start"]:].startswith("nicht")


def test_probabilities_sum_to_one_and_counts_are_exact(spark, docs, rows, monkeypatch):
    model = classlm.learn_classes(docs)
    counts = Counter(word.lower() for _, text, *_ in rows for word in WORD.findall(text or ""))
    assert model.tokens == sum(counts.values()) + len(rows) and model.types == len(counts) + 1
    assert np.allclose((10 ** model.transitions).sum(axis=1), 1)
    known = classlm.score_texts(docs, model, "doc_id").orderBy("doc_id", "n_tokens").collect()
    assert all(row.n_known == row.n_tokens and row.score < 0 for row in known)
    # The same scores come out when all words but the most frequent take the join.
    monkeypatch.setattr(classlm, "FREQUENT", 0.05)
    joined = classlm.score_texts(docs, model, "doc_id").orderBy("doc_id", "n_tokens").collect()
    for a, b in zip(known, joined, strict=True):
        assert (a.doc_id, a.n_known) == (b.doc_id, b.n_known)
        assert abs(a.score - b.score) < 1e-6 * abs(a.score) and abs(a.base_score - b.base_score) < 1e-6 * abs(a.score)


def test_no_unit_can_be_moved_to_advantage():
    rng = np.random.default_rng(1)
    pairs = rng.poisson(3, (20, 20)).astype(float)
    pairs[:10, 10:] *= 9
    label = classlm.exchange_classes(pairs, 4)

    def likelihood(label):
        member = np.eye(4)[label]
        table = member.T @ pairs @ member
        return sum((x * np.log(np.maximum(x, 1e-300))).sum() * sign for x, sign in ((table, 1), (table.sum(0), -1), (table.sum(1), -1)))

    best = likelihood(label)
    assert all(likelihood(np.where(np.arange(20) == unit, to, label)) <= best + 1e-6 for unit in range(20) for to in range(4))


def test_rare_words_of_one_ending_get_classes_of_their_own(spark):
    rnd = random.Random(3)
    # Two kinds of words take turns; all have the same ending, and most aren't among the most frequent.
    kinds = [[f"{kind}{i}end" for i in range(600)] for kind in "ab"]
    texts = [(" ".join(rnd.choice(kinds[i % 2]) for i in range(400)),) for _ in range(60)]
    model = classlm.learn_classes(spark.createDataFrame(texts, "text string"))
    number = {int(classlm._tokens(pa.array([word]))[0][0]): word[0] for kind in kinds for word in kind}
    found = defaultdict(Counter)
    for row in model.counts.where(F.col("word") != int(classlm.END)).collect():
        found[row["class"]][number[row.word]] += 1
    assert sum(max(kind.values()) for kind in found.values()) >= 0.98 * len(number)


def test_best_classes_are_those_of_a_full_count():
    rng = np.random.default_rng(2)
    pairs, own = rng.poisson(2, (20, 20)).astype(float), rng.integers(0, 4, 20)

    def likelihood(label):
        member = np.eye(4)[label]
        table = member.T @ pairs @ member
        return sum(classlm._x_log_x(x).sum() * sign for x, sign in ((table, 1), (table.sum(0), -1), (table.sum(1), -1)))

    member, others = np.eye(4)[own], pairs * (1 - np.eye(20))
    around = np.hstack((others.T @ member, others @ member, np.diag(pairs)[:, None]))
    word, key = np.nonzero(around)
    best = classlm.best_classes(member.T @ pairs @ member, own, word, key, around[word, key])
    for i in range(20):
        assert best[i] == np.argmax([likelihood(np.where(np.arange(20) == i, to, own)) for to in range(4)])


@pytest.mark.parametrize("pack", [lambda record: record, lambda record: gzip.compress(record)])
def test_damaged_archives_lose_only_the_damaged_records(pack):
    # Payloads that look like records, and bytes damaged on purpose.
    records = [pack(warc.warc_record(i, f"http://a.example/{i}", b"WARC/1.1\r\n\r\n" * (i % 3) + b"text", None)) for i in range(12)]
    data, rnd = b"".join(records), random.Random(2)
    assert [headers["warc-record-id"] for _, _, headers, _, _ in warc.salvage(data)] == [f"<urn:page:{i}>" for i in range(12)]
    for _ in range(60):
        at = rnd.randrange(len(data))
        for damaged in (data[:at] + bytes([data[at] ^ 0x55]) + data[at + 1:], data[:at] + data[at + 5:]):
            assert sum(headers is not None for _, _, headers, _, _ in warc.salvage(damaged)) >= 10


def test_a_member_of_many_records_loses_only_what_is_damaged():
    # Records made up for the test, with bytes damaged on purpose.
    rnd = random.Random(6)
    records = [warc.warc_record(i, f"http://a.example/{i}", rnd.randbytes(3000).hex().encode(), None) for i in range(40)]

    def ids(data):
        return [headers["warc-record-id"] for _, _, headers, _, _ in warc.salvage(data) if headers]

    every = [f"<urn:page:{i}>" for i in range(40)]
    one_bad = records[:5] + [records[5].replace(b"Content-Length: 6", b"Content-Length: 7")] + records[6:]
    found = list(warc.salvage(gzip.compress(b"".join(one_bad))))
    assert [x[2]["warc-record-id"] for x in found if x[2]] == every[:5] + every[6:] and sum(x[2] is None for x in found) == 1
    for level in (0, 6):
        whole = gzip.compress(b"".join(records), level)
        assert ids(whole) == every
        # The end is missing, then only the checksum is wrong, then a byte in the middle.
        half = ids(whole[:len(whole) // 2])
        assert half == every[:len(half)] and len(half) >= 18
        assert ids(whole[:-8] + bytes(8)) == every
        middle = len(whole) // 2
        damaged = ids(whole[:middle] + bytes([whole[middle] ^ 0x55]) + whole[middle + 1:])
        assert len(damaged) == len(set(damaged)) >= 18
        after = gzip.compress(warc.warc_record(40, "http://a.example/40", b"text", None))
        assert ids(whole[:middle] + after)[-1] == "<urn:page:40>"


def test_archived_pages_come_back(spark, tmp_path):
    pages = [(1, "http://a.example/", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "x y\r\n", None), (4, "http://b.example/", "é" * 70000),
             (None, "http://c.example/", "alone")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archives"))
    found = {row.record_id: row for row in warc.read_archives(spark, str(tmp_path / "archives")).collect()}
    assert len(found) == 5 and all(row.gap is None for row in found.values())
    assert (found["<urn:page:1>"].warc_type, found["<urn:page:1>"].refers_to) == ("revisit", "<urn:page:2>")
    assert found["<urn:page:1>"].payload_digest == found["<urn:page:2>"].payload_digest
    assert bytes(found["<urn:page:4>"].payload).decode() == "é" * 70000 and found["<urn:page:3>"].payload_bytes == 0


def test_url_rules_and_reputation(spark):
    bad, good = [("spam.example.org", True)] * 40, [(f"h{i}.example.com", False) for i in range(60)] * 3
    reputations = reputation.host_reputations(spark.createDataFrame([*bad, *good, (None, True)], "host string, bad boolean"))
    urls = [(1, "http://WWW.Example.com/en/x?q"), (2, "https://spam.example.org"), (3, "http://new.example.com/a#b"), (4, None),
            (5, "no scheme"), (6, "http://a.example.com/en/")]
    rules = [("allow", "www.example.com/en/"), ("block", "example.com/en/")]
    found = reputation.filter_urls(spark.createDataFrame(urls, "page_id int, url string"), rules, reputations)
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in found.collect()) == [
        (1, "www.example.com", "/en/x", "www.example.com/en/", "allow"), (2, "spam.example.org", "", None, "block"),
        (3, "new.example.com", "/a", None, "allow"), (4, "", "", None, "allow"), (5, "", "", None, "allow"),
        (6, "a.example.com", "/en/", "example.com/en/", "block")]


def test_vector_searches_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 16))
    vectors[100:140] = vectors[7]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    rows += [(600, None), (601, []), (602, [0.0] * 16), (603, [None] * 16), (604, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    lengths, whole = np.sqrt((vectors**2).sum(axis=1)), np.floor(vectors * 256)
    asks = F.col("vec_id") % 50 == 0

    def best(scores, query):
        order = [i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != query]
        return order[:5]

    near = defaultdict(list)
    for row in neighbours.nearest_vectors(table, asks).orderBy("query_id", "rank").collect():
        near[row.query_id].append(row.vec_id)
    hits = [len(set(near[q]) & set(best(vectors @ vectors[q] / lengths / lengths[q], q))) / 5 for q in range(0, 600, 50)]
    assert np.mean(hits) >= 0.9 and set(near) == set(range(0, 600, 50))
    # Equal vectors tie, and the smaller ids come first.
    assert near[100] == [7, 101, 102, 103, 104]

    integers = table.where("vec_id < 600").withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256)))
    top = defaultdict(list)
    for row in products.top_products(integers, asks).orderBy("query_id", "rank").collect():
        top[row.query_id].append((row.vec_id, row.score))
    for query in range(0, 600, 50):
        scores = whole @ whole[query]
        assert top[query] == [(i, int(scores[i])) for i in best(scores, query)]


def test_many_copies_of_a_query_tie_by_id():
    rng = np.random.default_rng(8)
    # The cosine of a vector and its copy is rounded to 1 for some vectors only, so there are several.
    for _ in range(8):
        vectors, ids = rng.normal(size=(3000, 16)), rng.permutation(3000)
        vectors[ids < 1000] = vectors[0]
        asked = np.flatnonzero(np.isin(ids, [0, 500, 999]))
        query, other, _ = neighbours.nearest_by_cosine(0.97)(ids[asked], vectors[asked], ids, vectors, 5)
        for i, row in enumerate(asked):
            assert ids[other[query == i]].tolist() == [x for x in range(6) if x != ids[row]][:5]


def test_empty_tables_give_empty_results(docs, tokenizer_file, spark):
    none = docs.limit(0)
    assert matrices.token_matrices(none, tokenizer_file).count() == 0
    assert packing.pack_documents(none, tokenizer_file).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert jaccard.near_duplicates(none).count() == 0
    assert languages.identify_languages(none, languages.learn_languages(none), "doc_id").count() == 0
    assert classlm.score_texts(none, classlm.learn_classes(none), "doc_id").count() == 0
    vectors = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert neighbours.nearest_vectors(vectors, F.lit(True)).count() == 0
    assert products.top_products(vectors, F.lit(True)).count() == 0
    assert reputation.host_reputations(spark.createDataFrame([], "host string, bad boolean")).count() == 0


def test_hosts_with_one_page_each_get_a_reputation(spark):
    pages = spark.createDataFrame([(f"h{i}.example", i % 2 == 0) for i in range(6)], "host string, bad boolean")
    found = reputation.host_reputations(pages).collect()
    assert len(found) == 6 and all(0 < row.share < 1 for row in found)


def test_texts_score_nothing_as_known_without_training(spark):
    docs = spark.createDataFrame([(1, "hello world")], "doc_id long, text string")
    row = classlm.score_texts(docs, classlm.learn_classes(docs.limit(0)), "doc_id").first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0)
