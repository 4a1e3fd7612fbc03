"""Training texts, token ids and masking against plain Python, on rows made up for the tests."""

import hashlib
import os
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from playmetrics.llm import (chat_windows, contour, fill_middle, personal_data, secret_scan, token_files, whitening)

WORD_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

TEXTS = [None, "", "a", "one two\nthree", "É 日本 12 \U0001f600 end", "holds <P> itself", "ends with <", "$1 \\ (x", "ab " * 60_000]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts many times under other ids, a repeated row, a row without an id, and a column that clashes with a result."""
    rows = [(i, TEXTS[i % len(TEXTS)], "clash") for i in range(90)] + [(3, TEXTS[3], "clash"), (None, "no id", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, form string")


def cut(key, text):
    """The cut that the drawn numbers ask for, worked out unit by unit."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    a, b, c, d = (int(digest[i: i + 8], 16) for i in range(0, 32, 8))
    start, end = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:start], units[start:end], units[end:]))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 90:
        return len(units), "plain", text, None, None
    if d % 100 < 20:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_middles_equal_a_cut_unit_by_unit(docs):
    made = fill_middle.fill_in_middle(docs)
    rows = made.select("*", fill_middle.restore(made.output, made.form).alias("restored")).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(rows) == docs.count() and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert tuple(r)[1:6] == cut(r.doc_id, texts[r.doc_id])
        assert r.restored == texts[r.doc_id]


def test_middles_of_an_empty_table(docs):
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


def conversations():
    """Short and long conversations, with and without a system turn, texts with turn marks, nulls and repeated rows."""
    draw = np.random.default_rng(4)
    out = []
    for conv in range(40):
        roles = (["system"] if conv % 3 == 0 else []) + ["user", "assistant"] * int(draw.integers(1, 30))
        for turn, role in enumerate(roles):
            words = "w " * int(draw.integers(0, 150 if turn % 7 == 0 else 20))
            out.append((conv, turn, role, words + [r"</turn> <\turn>", "<turn>\n", "", "é</turn"][turn % 4]))
    return out + [(100, None, "user", "last"), (100, 0, None, None), (101, 1, "assistant", "twice"),
                  (101, 1, "assistant", "twice"), (None, 0, "user", "no id"), (102, 0, "system", "s " * 500),
                  (102, 1, "user", "hi"), (102, 2, "assistant", "ho"), (103, 0, "a\nb </turn>", "odd role")]


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame([(*t, "clash") for t in conversations()],
                                 "conv_id long, turn long, role string, text string, window string")


def by_conversation():
    out = {}
    for conv, turn, role, text in conversations():
        out.setdefault(conv, []).append((turn is None, turn or 0, role or "", text or ""))
    return {conv: [t[2:] for t in sorted(rows)] for conv, rows in out.items()}


def test_windows_hold_every_turn_once_and_keep_to_the_budget(turns):
    budget, history = 200, 40
    made = chat_windows.chat_windows(turns, budget, history)
    rows = made.select("*", chat_windows.turns_of(made.text).alias("turns"),
                       chat_windows.learned_text(made.text, made.loss).alias("learned")).orderBy("window").collect()
    assert max(r.window for r in rows) > 2
    for conv, want in by_conversation().items():
        windows = [r for r in rows if r.conv_id == conv]
        assert [r.window for r in windows] == list(range(len(windows)))
        assert [tuple(t) for r in windows for t in r.turns[r.n_repeated:]] == want
        assert "".join(r.learned for r in windows) == "".join(text for role, text in want if role == "assistant")
        for before, r in zip([None, *windows], windows):
            assert r.n_turns == len(r.turns) > r.n_repeated
            system = want[0][0] == "system"
            assert r.n_tokens <= budget or r.n_turns - r.n_repeated == 1 + (system and r.window == 0)
            repeated = [tuple(t) for t in r.turns[:r.n_repeated]]
            if before is None:
                assert not repeated
            else:
                assert not system or repeated.pop(0) == want[0]
                assert not repeated or repeated == [tuple(t) for t in before.turns[-len(repeated):]]


def test_conversation_digests_equal_the_turns(turns):
    got = {r.conv_id: r for r in chat_windows.conversation_digests(turns).collect()}
    want = by_conversation()
    assert set(got) == set(want)
    for conv, said in want.items():
        learned = "".join(text for role, text in said if role == "assistant")
        assert got[conv].n_turns == len(said) and got[conv].loss_chars == len(learned)
        assert got[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
    assert chat_windows.conversation_digests(turns.limit(0)).count() == 0


SPECTRA = {"spread": np.arange(1.0, 31), "one large": np.r_[1e6, np.linspace(0.9, 1, 29)], "ties": np.r_[[5.0] * 6, np.ones(24)],
           "no rank": np.r_[7.0, 3.0, np.zeros(28)], "nearly flat": 1 + np.linspace(0, 1e-3, 30), "single": np.array([2.0])}


@pytest.mark.parametrize("name", SPECTRA)
def test_contour_finds_the_largest_eigenvalues(name):
    want = np.sort(SPECTRA[name])[::-1]
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((len(want),) * 2))[0]
    matrix = (turn * want) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = contour.largest(matrix, 4)
    expected = want[:4][want[:4] > 0]
    assert np.allclose(values, expected, rtol=1e-9, atol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-9)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * want[0]


def test_contour_on_diagonal_matrices():
    assert np.allclose(contour.largest(np.diag([1.0, 2, 4, 8, 16, 32]), 4)[0], [32, 16, 8, 4])
    assert len(contour.largest(np.zeros((3, 3)), 4)[0]) == 0


def test_whitening_equals_the_eigenvectors_of_the_covariance(spark):
    draw = np.random.default_rng(3)
    x = np.floor(draw.standard_normal((500, 12)) * np.arange(1, 13) * 40).astype(int)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, x[0].tolist()) for i in range(300)]
    odd = [(2000, None), (2001, [None, 1]), (None, x[1].tolist())]
    got = whitening.whiten(spark.createDataFrame(rows + odd, "id long, vector array<long>")).collect()
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert sorted((r.id, r.component) for r in got if r.id is not None) == sorted((i, c) for i, _ in rows for c in range(1, 5))
    sums = x.sum(0)
    for c in range(1, 5):
        some = {r.id: r for r in got if r.component == c}
        whitened = (x - x.mean(0)) @ axes[:, -c] / np.sqrt(values[-c])
        sign = np.sign(whitened[0] * some[0].whitened)
        assert np.allclose([some[i].whitened for i in range(500)], sign * whitened, atol=1e-9)
        assert some[0].whitened == some[1000].whitened and some[None].whitened == some[1].whitened
        assert [some[i].deviation for i in range(500)] == ((500 * x - sums) ** 2).sum(1).tolist()
        assert np.isclose(some[0].explained, values[-c] / values.sum()) and some[0].identity_error < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, [])], [(1, None)], [(1, [3, 4]), (2, [3, 4])]])
def test_whitening_without_variance_gives_no_rows(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, "id long, vector array<long>")).collect() == []


def test_whitening_pads_shorter_vectors_and_marks_sums_beyond_64_bits(spark):
    big = 3_000_000_000
    got = whitening.whiten(spark.createDataFrame([(1, [big]), (2, [0, 0]), (3, [0, 5])], "id long, vector array<long>"))
    deviation = {r.id: r.deviation for r in got.collect()}
    assert deviation == {1: None, 2: big ** 2 + 25, 3: big ** 2 + 100}


def test_words_that_end_in_a_mark_once_normalised_keep_their_signs(spark, tmp_path):
    """Lower-casing or decomposing the last letter can leave a mark at the end, which merges with the full stop."""
    texts = ["BİRİNCİ.", "फफ़.", "İ, İ.", "ordinary words, with signs.", "É.", ""]
    library = Tokenizer.from_file(WORD_TOKENIZER)
    token_files.write(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), str(tmp_path / "ids"),
                      WORD_TOKENIZER)
    got = token_files.fetch(spark, str(tmp_path / "ids"), token_files.id_type(WORD_TOKENIZER)).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u2").tolist() for r in got} == {
        i: [*library.encode(t, add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}


def test_secrets_in_rows_without_an_id_are_masked(spark):
    """Made-up key in the format of a cloud access key."""
    key = "AKIA" + "QWERTYUIOP123456"
    docs = spark.createDataFrame([(None, f"aws key = {key}"), (None, "nothing here"), (1, f"again {key}")],
                                 "doc_id long, text string")
    masked = secret_scan.redact(docs, secret_scan.secrets(docs))
    texts = [r.text for r in masked.collect()]
    assert len(texts) == 3 and "nothing here" in texts and not [t for t in texts if key in t]


@pytest.mark.parametrize("context", ["mobile:", "mobile: ", '"phone":"'])
def test_contexts_may_touch_their_identifier(spark, context):
    """Made-up numbers: ten in a known format teach the context, which then finds one in another format."""
    rows = [(i, f"Call {context}+49 170 55501{i:02}") for i in range(10)] + [(99, f"Call {context}555-0199-77")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.learned for r in personal_data.find_personal_data(docs).collect()}
    assert [(s.kind, s.start) for s in found[99]] == [("phone", len(f"Call {context}"))]
