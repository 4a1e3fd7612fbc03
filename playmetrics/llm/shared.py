"""Helpers that several corpus operators use."""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from playmetrics.session import scratch_path

# A single space between two non-space characters. The tokenizers used here never merge across its left side.
CUT = re.compile(r" (?<=\S )(?=\S)")


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a frame once to the shared checkpoint folder and read it back: lineage ends there, and sizes are known."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pieces(text: str) -> list[str]:
    """Cut a text where tokens never cross: before each single space that stands between words."""
    words = CUT.split(text)
    return words[:1] + [" " + w for w in words[1:]]


def split_signs(parts: list[str], is_letter: Callable[[str], bool] = str.isalpha) -> tuple[list[str], list[str]]:
    """Part each piece into what ends in a letter and the full stops and commas behind it, which never merge."""
    words = [w if is_letter((w := p.rstrip(".,"))[-1:]) else p for p in parts]
    return words, [p[len(w):] for w, p in zip(words, parts, strict=True)]


def slices(texts: Iterable[str | None], chars: int = 1 << 20) -> Iterator[list[str]]:
    """The texts in order, null as empty, in lists of about ``chars`` characters, so that memory follows the slice."""
    out: list[str] = []
    held = 0
    for text in texts:
        out.append(text or "")
        held += len(out[-1])
        if held >= chars:
            yield out
            out, held = [], 0
    if out:
        yield out


def per_text(work: Callable[[list[str]], list], texts: list[list[str]]) -> Iterator[list]:
    """Apply ``work`` once to the parts of all texts, and give each text's results."""
    results = iter(work([part for parts in texts for part in parts]))
    return (list(islice(results, len(parts))) for parts in texts)


class Memo:
    """Remembers a function's result per piece of text, and starts afresh when it holds ``limit`` pieces."""

    def __init__(self, work: Callable[[list[str]], list], limit: int = 400_000):
        self.work = work
        self.limit = limit
        self.known: dict[str, object] = {}

    def __call__(self, parts: list[str]) -> list:
        new = [p for p in set(parts) if p not in self.known]
        if len(self.known) + len(new) > self.limit:
            self.known.clear()
            new = list(set(parts))
        if new:
            self.known.update(zip(new, self.work(new), strict=True))
        return list(map(self.known.__getitem__, parts))


_KEPT: dict[str, object] = {}


def kept(name: str, make: Callable[[], object]) -> object:
    """The lookup table of this name. A Python worker keeps one between tasks, until another is asked for."""
    if name not in _KEPT:
        _KEPT.clear()
        _KEPT[name] = make()
    return _KEPT[name]


def free_kept() -> None:
    """Free the table that an earlier operator has kept in this Python worker: Spark uses workers again."""
    if _KEPT:
        _KEPT.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()


class PieceTokenizer:
    """Ids per piece of text by a file of the tokenizers library, each put into a form of the caller's.

    Letters never merge with signs in these tokenizers, so words are encoded apart from the full stops and commas
    behind them. Plain lower-case words go straight to the library's model, if a trial shows that the steps before it
    leave such words as they are: byte-level tokenizers write the space before a word as a letter, others drop it.
    """

    TRIAL = (" the", " entirely", " qzxv", " internationalisation")

    def __init__(self, path: str, form: Callable[[list[int]], object], join: Callable[[object, object], object]):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.form, self.join = form, join
        self.letters: dict[str, bool] = {}
        self.space = next((s for s in ("\u0120", "") if all(self._model(s + w[1:]) == self._whole([w])[0]
                                                            for w in self.TRIAL)), None)
        self.stems = Memo(self._encode)
        self.memo = Memo(self._apart, 300_000)

    def _model(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(word)]

    def _whole(self, parts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def _encode(self, parts: list[str]) -> list:
        skip = 1 if self.space else 0
        plain = [self.space is not None and p.isascii() and (w := p[skip:]).islower() and w.isalpha()
                 and p[:skip] in ("", " ") for p in parts]
        rest = iter(self._whole([p for p, easy in zip(parts, plain, strict=True) if not easy]))
        return [self.form(self._model((self.space or "") + p[skip:]) if easy else next(rest))
                for p, easy in zip(parts, plain, strict=True)]

    def _is_letter(self, sign: str) -> bool:
        """Whether a letter is still one at its end once the tokenizer has normalised it: some end in a mark then, which
        merges with signs behind it."""
        if sign not in self.letters:
            normal = self.tokenizer.normalizer.normalize_str(sign) if self.tokenizer.normalizer else sign
            self.letters[sign] = sign.isalpha() and normal[-1:].isalpha()
        return self.letters[sign]

    def _apart(self, parts: list[str]) -> list:
        words, signs = split_signs(parts, self._is_letter)
        return list(map(self.join, self.stems(words), self.stems(signs)))

    def _cut(self, text: str) -> list[str]:
        if self.space == "":  # spaces and line ends are dropped, so any of them is a place to cut
            return text.replace("\n", " ").split(" ")
        return pieces(text)

    def __call__(self, text: str) -> list:
        return self.memo(self._cut(text))

    def many(self, texts: list[str]) -> Iterator[list]:
        return per_text(self.memo, [self._cut(t) for t in texts])
