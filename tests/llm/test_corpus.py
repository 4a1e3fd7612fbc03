"""Corpus operators against brute force on small rows made up for the tests, odd rows included."""

import os
import zlib

import numpy as np
import pytest
import tiktoken

from playmetrics.llm import (byte_pairs, decontaminate, near_duplicates, nearest_vectors, perfect_hash, personal_data,
                             quality, secret_scan, shared, token_counts, token_files, warc)
from playmetrics.llm.shared import staged

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORDS = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
TEXTS = [None, "", " ", "One word.", "a  b \n c's\t\tx", "日本語 テキスト 12 É", "x" * 5000, " ".join(WORDS),
         " ".join(WORDS), " ".join(WORDS[:190] + ["changed"] + WORDS[191:])]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with repeats, an extra column whose name clashes with a result, and a row without an id."""
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def by_id(df):
    return {r.doc_id: r for r in df.collect() if r.doc_id is not None}


def test_perfect_hash_fills_every_slot_once():
    for n in (0, 1, 2, 1000):
        keys = perfect_hash.mix(np.arange(n))
        assert sorted(perfect_hash.slots(keys, perfect_hash.build(keys), n)) == list(range(n))


def test_byte_pairs_equal_the_library_and_decode_to_the_text(docs):
    lines = byte_pairs.load_ranks(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, special_tokens={},
                                mergeable_ranks=byte_pairs.BytePairs(lines).ranks)
    got = by_id(byte_pairs.decode(byte_pairs.encode(docs, lines), lines))
    for i, text in enumerate(TEXTS):
        assert list(got[i].ids) == library.encode_ordinary(text or "")
        assert bytes(got[i].decoded).decode() == (text or "")


def test_token_counts_use_the_cache(docs, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    cache = str(tmp_path / "cache")
    library = Tokenizer.from_file(path)
    for _ in range(2):
        got = by_id(token_counts.count_tokens(docs, path, cache))
        assert [got[i].n_tokens for i in range(len(TEXTS))] == [len(library.encode(t or "").ids) for t in TEXTS]
        assert docs.sparkSession.read.parquet(cache).count() == len({t or "" for t in TEXTS} | {"no id"})


def test_token_files_find_documents_by_key(spark, docs, tmp_path):
    path, tokenizer = str(tmp_path / "shards"), os.path.join(TOKENIZERS, "word_bpe_49k.json")
    token_files.write(docs, path, tokenizer, shard_chars=2000)
    kind = token_files.id_type(tokenizer)
    assert sorted(by_id(token_files.fetch(spark, path, kind))) == list(range(len(TEXTS)))
    some = by_id(token_files.fetch(spark, path, kind, spark.createDataFrame([(3,), (7,), (999,)], "doc_id long")))
    assert sorted(some) == [3, 7]


def test_salvage_goes_on_behind_damage():
    records = [zlib.compress(warc.record(i, None, b"page %d" % i, None, "2026-01-01T00:00:00Z"), 6, 31)
               for i in range(3)]
    broken = bytearray(records[1])
    broken[40] ^= 0xFF  # damaged on purpose
    rows = list(warc.salvage(memoryview(records[0] + bytes(broken) + records[2])))
    assert [r.get("payload") for r in rows] == [b"page 0", None, b"page 2"]
    assert (rows[1]["place"], rows[1]["length"]) == (len(records[0]), len(broken))


@pytest.mark.parametrize("pack", [bytes, lambda record: zlib.compress(record, 6, 31)])
def test_records_with_very_long_urls_are_read(pack):
    url = "data:text/plain," + "x" * 200_000
    record = warc.record(1, url, b"page", None, "2026-01-01T00:00:00Z")
    rows = list(warc.salvage(memoryview(pack(record) * 2)))
    assert [(r.get("uri"), r.get("payload")) for r in rows] == [(url, b"page")] * 2


def test_benchmark_windows(spark, docs):
    items = spark.createDataFrame([(1, " ".join(WORDS[50:62])), (2, "one word"), (3, None)], "item_id long, text string")
    got = by_id(decontaminate.contamination(docs, items))
    assert {i: (r.n_hit, r.item_list) for i, r in got.items()} == {
        3: (2, "2"), 7: (12, "1"), 8: (12, "1"), 9: (12, "1")}


def test_items_that_share_a_phrase_stay_rows(spark, docs):
    items = spark.createDataFrame([(i, " ".join(WORDS[50:60] + [f"only{i}"])) for i in range(300)],
                                  "item_id long, text string")
    assert not [kind for _, kind in decontaminate.occurrences(docs, items).dtypes if kind.startswith("array")]
    got = by_id(decontaminate.contamination(docs, items))
    everyone = ",".join(sorted(map(str, range(300))))
    assert {i: (r.n_hit, r.n_items, r.item_list) for i, r in got.items()} == {i: (10, 300, everyone) for i in (7, 8, 9)}


def test_overlapping_windows_share_their_anchors(spark):
    passage = " ".join([*WORDS[:5], "rare", "scarce", *WORDS[5:10]])
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = spark.createDataFrame([(1, passage), (2, " ".join(WORDS))], "doc_id long, text string")
    wanted = decontaminate.windows(items, 6)
    index = decontaminate.build_index(docs, wanted.selectExpr("explode(terms) AS term").distinct())
    pairs, places = decontaminate.anchor_pairs(decontaminate.anchors(wanted, index))
    assert places.count() == 7
    assert pairs.count() == 3  # five of the windows hold both rare words


@pytest.mark.parametrize("slack", [0, 2])
def test_passages_equal_a_search_of_every_place(spark, slack):
    # Made-up texts of few words, so that windows repeat words and overlap; with a repeated id and rows without id or text.
    draw = np.random.default_rng(3)
    text = lambda n: " ".join(draw.choice(["a", "b", "c", "d", "e"], n, p=[.5, .2, .15, .1, .05]))
    items = [(i, text(n)) for i, n in enumerate([2, 4, 5, 7, 12])] + [(None, "a b"), (9, None), (10, "missing here")]
    texts = [(i, text(40)) for i in range(30)] + [(3, text(40)), (None, text(40)), (40, None), (41, "")]
    windows = {tuple(w[k:k + 4]) for _, t in items if t for w in [t.split()] for k in range(max(1, len(w) - 3))}
    want = [(i, k, len(w), " ".join(w)) for i, t in texts if i is not None and t for x in [t.split()] for w in windows
            for k in range(len(x)) if tuple(x[k:k + len(w)]) == w]
    found = decontaminate.occurrences(spark.createDataFrame(texts, "doc_id long, text string"),
                                      spark.createDataFrame(items, "item_id long, text string"), 4, slack).collect()
    assert sorted((r.doc_id, r.start, r.length, r.phrase) for r in found if r.exact) == sorted(want)


def test_near_duplicates_group_copies(docs):
    got = by_id(near_duplicates.near_duplicates(docs))
    assert [got[i].component_id for i in range(len(TEXTS))] == [0, 1, 2, 3, 4, 5, 6, 7, 7, 7]


def test_large_group_of_near_copies_equals_all_comparisons(spark):
    # Made-up copies of two texts with few or many changed words, so that some fall just short of the similarity.
    draw = np.random.default_rng(9)
    texts = []
    for i in range(700):
        words = [f"{'ab'[i % 7 == 0]}{k}" for k in range(120)]
        for at in draw.integers(0, 120, draw.integers(0, 16)):
            words[at] = f"new{draw.integers(0, 4000)}"
        texts.append(" ".join(words))
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    want = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            both = len(sets[a] & sets[b])
            if want[a] != want[b] and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((want[a], want[b]))
                want = [low if x == high else x for x in want]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(near_duplicates.near_duplicates(docs, width=2))
    assert len(set(want)) > 3
    assert [got[i].component_id for i in range(len(texts))] == want


def test_near_copies_are_first_compared_with_few_others(spark, monkeypatch):
    # Made-up copies of one text, each with a word of its own.
    texts = [" ".join(f"new{i}" if k == i % 120 else f"w{k}" for k in range(120)) for i in range(300)]
    tables = {}
    monkeypatch.setattr(near_duplicates, "staged", lambda df, name: tables.setdefault(name, staged(df, name))
                        if name == "pairs" else staged(df, name))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in by_id(near_duplicates.near_duplicates(docs)).values()} == {0}
    assert tables["pairs"].count() <= 15 * len(texts)


@pytest.mark.parametrize("start", [lambda df: near_duplicates.profile(df, 5), quality.train])
def test_kept_tables_are_freed_before_large_steps(spark, start):
    class Here:
        """A frame without rows that runs its first Python step in this process, and goes no further."""

        def select(self, *columns):
            return self

        where = select

        def mapInArrow(self, work, schema):
            assert list(work(iter([]))) == []
            raise EOFError

    shared.kept("table", dict)
    assert shared._KEPT
    with pytest.raises(EOFError):
        start(Here())
    assert not shared._KEPT


def test_nearest_vectors_equal_all_scores(spark):
    rows = np.random.default_rng(3).integers(-50, 50, (300, 24))
    frame = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(rows)] + [(None, [1]), (900, None)],
                                  "id long, vector array<long>")
    got = nearest_vectors.top_k(frame, frame.where("id < 5"), 7).orderBy("query_id", "rank").collect()
    want = []
    for q in range(5):
        best = sorted((-int(rows[q] @ x), i) for i, x in enumerate(rows) if i != q)[:7]
        want += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    assert [tuple(r) for r in got] == want


def test_query_vectors_stay_spread(spark, monkeypatch):
    tables = {}
    monkeypatch.setattr(nearest_vectors, "staged", lambda df, name: tables.setdefault(name, staged(df, name)))
    frame = spark.range(400).repartition(8).selectExpr("id", "array(id, 1L) AS vector")
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")
    try:
        assert nearest_vectors.top_k(frame, frame, 3).count() == 1200
    finally:
        spark.conf.unset(merge)
    assert len(tables["queries"].inputFiles()) > 1


def test_contexts_find_identifiers_that_no_pattern_knows(spark):
    # Made-up contact lines: the numbers behind "mobile:" are known by their plus sign, all but the last.
    rows = [(i, f"mobile: +1 (555) 010-{1000 + i} thanks") for i in range(9)] + [(9, "mobile: 555-0199-22 thanks")]
    got = by_id(personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [s.start for s in got[0].phone] == [8]
    assert [(s.kind, s.start, s.end) for s in got[9].learned] == [("phone", 8, 19)]


def test_secrets_are_masked_and_words_are_not(spark):
    # Made-up credentials.
    rows = [(i, f'the token = "{i:08x}c0ffee11aa22bb33cc44dd55" and internationalisationwords here') for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = by_id(secret_scan.redact(docs, secret_scan.secrets(docs)))
    assert all(r.text == f'the token = "{secret_scan.MASK}" and internationalisationwords here' for r in out.values())


def test_secrets_are_found_where_most_candidates_look_alike(spark):
    # Made-up credentials and order numbers; all candidates of a kind have equal features.
    rows = [(i, "order ABCDEFGH-1 was sent") for i in range(100)]
    rows += [(100 + i, 'the token = "c0ffee11aa22bb33cc44dd55"') for i in range(100)]
    found = secret_scan.secrets(spark.createDataFrame(rows, "doc_id long, text string"), most_labelled=60).collect()
    assert len(found) == 200
    assert {r.doc_id for r in found if r.secret} == set(range(100, 200))


def test_private_keys_are_masked_to_their_last_line(spark):
    # Made-up keys of random characters: whole, with escaped line ends, and cut off; among many other candidates.
    draw = np.random.default_rng(4)
    lines = ["".join(draw.choice(list("ABCDEFGHabcdefgh01234567+/"), 64)) for _ in range(25)]
    first, last = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    keys = ["\n".join([first, "Proc-Type: 4,ENCRYPTED", "", *lines, "c2hvcnQ=", last]),
            "\\n".join([first, *lines, last]), "\n".join([first, *lines])]
    texts = [f"id 1{key} end" for key in keys]
    texts += [f"order ABCDEFGH-{i}" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = by_id(secret_scan.redact(docs, secret_scan.secrets(docs)))
    assert [out[i].text for i in range(3)] == [f"id 1{secret_scan.MASK} end"] * 3


def made_up_prose(n):
    draw = np.random.default_rng(5)
    return [" ".join("".join(map(chr, draw.integers(97, 123, n))) for n in draw.integers(2, 9, 60)) for _ in range(n)]


def test_quality_rejects_shouting(spark):
    prose = made_up_prose(120)
    rows = [(i, t if i < 100 else t.upper().replace(" ", "!! ") + "!!") for i, t in enumerate(prose)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id for r in quality.keep_good(docs, quality.train(docs)).collect()}
    assert kept == set(range(100))


def test_quality_learns_from_texts_among_many_nulls(spark):
    texts = [None] * 2000 + [t if i < 250 else t.upper().replace(" ", "!! ") for i, t in enumerate(made_up_prose(300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id for r in quality.keep_good(docs, quality.train(docs, most_training=200)).collect()}
    assert {i for i in kept if i >= 2000} == set(range(2000, 2250))


def test_quality_rejects_a_sentence_said_a_hundred_times(spark):
    # The last 60 also shout, so that several labellers agree on them and are trusted.
    said = [t if i < 240 else t.upper().replace(" ", "!! ") for i, t in enumerate(made_up_prose(300))]
    texts = [t if i < 210 else " ".join([t[:80]] * 100) for i, t in enumerate(said)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id for r in quality.keep_good(docs, quality.train(docs)).collect()}
    assert kept == set(range(210))


def test_repetition_late_in_a_text_gets_a_bad_vote():
    prose = made_up_prose(100)
    assert "b" not in quality.Signals.of(" ".join(prose)).votes()
    assert "b" in quality.Signals.of(" ".join(prose + [prose[0]] * 1000)).votes()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert quality.keep_good(none, quality.train(none)).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert staged(none, "none").count() == 0
