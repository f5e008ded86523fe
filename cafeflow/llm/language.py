"""Language identification of mixed text: per-word scores, then the best sequence of languages.

Each word is scored for every language by its letter groups. The scripts in a
word narrow the languages to those that use them, and a Viterbi pass with a
fixed cost for each switch labels spans, so single foreign words do not break
a passage while real changes of language are found.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cafeflow.llm.common import as_batch, text_slices

UNKNOWN = "und"
GROUPS = 1 << 16
SLICE_BYTES = 4 << 20

# First lead byte of UTF-8 ranges and the script that begins there.
SCRIPT_RANGES = [(0x00, "Latin"), (0xCD, "Greek"), (0xD0, "Cyrillic"), (0xD5, "Hebrew"), (0xD8, "Arabic"),
                 (0xE0, "Indic"), (0xE1, "Latin"), (0xE3, "Han and Kana"), (0xEA, "Hangul"), (0xEE, "other")]
_SCRIPTS = list(dict.fromkeys(name for _, name in SCRIPT_RANGES))


def _script_of_byte() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for first, name in SCRIPT_RANGES:
        table[first:] = _SCRIPTS.index(name)
    table[0x80:0xC0] = 0  # continuation bytes say nothing
    return table


def _byte_classes() -> np.ndarray:
    """Lower-case letters as themselves, all other ASCII as a space, non-ASCII bytes as letters."""
    table = np.arange(256, dtype=np.uint8)
    table[:0x80] = 0x20
    for c in range(ord("a"), ord("z") + 1):
        table[c] = table[c - 32] = c
    return table


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # log probability of a letter group, by group and language
    allowed: np.ndarray  # by script and language: 0, or a large cost where a language does not use the script


@dataclass
class Words:
    """Words of several texts: offsets in the joined bytes, the text of each word, letter groups and scripts."""
    begin: np.ndarray
    end: np.ndarray
    text: np.ndarray
    groups: np.ndarray
    first: np.ndarray  # index of each word's first letter group
    script: np.ndarray
    text_begin: np.ndarray


def find_words(texts: list[bytes]) -> Words:
    joined = np.frombuffer(b"  " + b" ".join(texts) + b"   ", np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    text_begin = np.cumsum(sizes + 1) - sizes - 1 + 2
    plain = _byte_classes()[joined]
    # Accented capitals of the Latin-1 block, whose second byte is 0x20 below that of the small letter.
    capital = (joined[1:] >= 0x80) & (joined[1:] <= 0x9E) & (joined[:-1] == 0xC3)
    plain[1:][capital] += 0x20
    letter = plain != 0x20
    at = np.flatnonzero(letter)
    starts = np.flatnonzero(letter[at - 1] == 0) if len(at) else at
    wide = plain.astype(np.uint32)
    groups = (wide[at - 1] << 24) | (wide[at] << 16) | (wide[at + 1] << 8) | wide[at + 2]
    groups = (groups * np.uint32(2654435761)) >> np.uint32(16)
    begin = at[starts]
    end = at[np.append(starts[1:], len(at)) - 1] + 1 if len(at) else at
    script = np.maximum.reduceat(_script_of_byte()[joined[at]], starts) if len(at) else np.empty(0, np.uint8)
    return Words(begin, end, np.searchsorted(text_begin, begin, "right") - 1, groups, starts, script, text_begin)


def viterbi(scores: np.ndarray, text: np.ndarray, texts: int, switch_cost: float) -> np.ndarray:
    """Best language of every word; ``text`` is the ascending text number of each word."""
    count = np.bincount(text, minlength=texts)
    order = np.argsort(-count, kind="stable")
    begin, count = (np.cumsum(count) - count)[order], count[order]
    stay = np.ones(scores.shape, bool)
    best_before = np.zeros(len(scores), np.int16)
    value = np.zeros((int(np.count_nonzero(count)), scores.shape[1]))
    final = np.zeros(len(value), np.int64)
    steps = int(count[0]) if len(count) else 0
    active = np.searchsorted(-count, -np.arange(1, steps + 1), "right")  # texts with more than t words
    for t in range(steps):
        n = active[t]
        at, v = begin[:n] + t, value[:n]
        if t:
            best = v.argmax(axis=1)
            switched = (v[np.arange(n), best] - switch_cost)[:, None]
            stay[at] = v >= switched
            best_before[at] = best
            v = np.maximum(v, switched)
        value[:n] = v + scores[at]
        ends = active[t + 1] if t + 1 < steps else 0
        final[ends:n] = value[ends:n].argmax(axis=1)
    path = np.zeros(len(scores), np.int64)
    state = final
    for t in range(steps - 1, -1, -1):
        n = active[t]
        at = begin[:n] + t
        path[at] = state[:n]
        state[:n] = np.where(stay[at, state[:n]], state[:n], best_before[at])
    return path


def fit(labelled: DataFrame, max_rows: int = 20_000) -> LanguageModel:
    """Learn letter-group frequencies from rows of ``text`` and ``lang``.

    At most about ``max_rows`` rows are used, chosen by a hash of their text.
    Rows without text or language are left out.
    """
    rows = labelled.select("text", "lang").filter("text is not null and lang is not null")
    count = rows.count()
    share = min(1.0, max_rows / max(1, count))
    rows = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)
    schema = pa.schema([("lang", pa.string()), ("groups", pa.binary()), ("scripts", pa.binary())])

    def run(batches):
        groups, scripts = {}, {}
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            langs = np.array(batch.column("lang").to_pylist(), object)
            texts = [t.encode("utf-8", "surrogatepass") for t in batch.column("text").to_pylist()]
            for lang in set(langs):
                words = find_words([texts[i] for i in np.flatnonzero(langs == lang)])
                groups[lang] = groups.get(lang, 0) + np.bincount(words.groups, minlength=GROUPS)
                scripts[lang] = scripts.get(lang, 0) + np.bincount(words.script, minlength=len(_SCRIPTS))
        if groups:
            yield as_batch(schema, list(groups), [g.astype("<i8").tobytes() for g in groups.values()],
                           [s.astype("<i8").tobytes() for s in scripts.values()])

    # A few tasks, so that the driver gets a few tables of fixed size for each language.
    parts = rows.repartition(4).mapInArrow(run, "lang string, groups binary, scripts binary").toArrow().to_pylist()
    languages = sorted({p["lang"] for p in parts})
    if not languages:
        return LanguageModel([], np.zeros((GROUPS, 0), np.float32), np.zeros((len(_SCRIPTS), 0), np.float32))
    total = {k: np.array([sum(np.frombuffer(p[k], "<i8") for p in parts if p["lang"] == lang) for lang in languages], np.float64)
             for k in ("groups", "scripts")}
    smooth = total["groups"] + 0.1
    scores = np.log(smooth / smooth.sum(axis=1, keepdims=True)).T.astype(np.float32)
    used = total["scripts"] >= 0.01 * np.maximum(1, total["scripts"].sum(axis=1, keepdims=True))
    return LanguageModel(languages, scores, np.where(used, 0, -1000).T.astype(np.float32))


def label_texts(texts: list[str | None], model: LanguageModel, switch_cost: float) -> list[tuple]:
    """Per text: language, its share of the letters, and spans (begin, end, language) in UTF-8 bytes."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    words = find_words(raw)
    out = [(UNKNOWN, 0.0, [])] * len(texts)
    if not len(words.begin) or not model.languages:
        return out
    scores = np.add.reduceat(model.scores[words.groups], words.first, axis=0) + model.allowed[words.script]
    path = viterbi(scores, words.text, len(texts), switch_cost)
    letters = np.zeros((len(texts), len(model.languages)))
    np.add.at(letters, (words.text, path), words.end - words.begin)
    change = np.flatnonzero(np.concatenate([[True], (words.text[1:] != words.text[:-1]) | (path[1:] != path[:-1])]))
    stop = np.append(change[1:], len(path)) - 1
    spans = [[] for _ in texts]
    for i, b, e, k in zip(words.text[change].tolist(), (words.begin[change] - words.text_begin[words.text[change]]).tolist(),
                          (words.end[stop] - words.text_begin[words.text[change]]).tolist(), path[change].tolist()):
        spans[i].append({"begin": b, "end": e, "lang": model.languages[k]})
    top, total = letters.argmax(axis=1), letters.sum(axis=1)
    for i in np.flatnonzero(total).tolist():
        # Symbols outside ASCII look like letters byte by byte, so look for a real one.
        if any(map(str.isalpha, texts[i])):
            out[i] = (model.languages[top[i]], letters[i, top[i]] / total[i], spans[i])
    return out


def identify(docs: DataFrame, model: LanguageModel, switch_cost: float = 15.0) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred``, ``lang_score`` and ``lang_spans``.

    ``lang_pred`` is the language of most letters and ``lang_score`` its share
    of them; texts that are null or have no letter get ``und`` and 0. Columns of
    those names that ``docs`` already has are replaced. Repeated rows stay.
    """
    added = {"lang_pred": pa.string(), "lang_score": pa.float64(), "lang_spans": pa.list_(
        pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))}
    kept = [c for c in docs.columns if c.lower() not in added]
    docs = docs.select(*[F.col(f"`{c}`") for c in kept])
    schema = StructType([*docs.schema, *StructType.fromDDL(
        "lang_pred string, lang_score double, lang_spans array<struct<begin:long,end:long,lang:string>>")])

    def run(batches):
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            found = label_texts(batch.column("text").to_pylist(), model, switch_cost)
            columns = [pa.array(list(c), t) for c, t in zip(zip(*found), added.values())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *added])

    return docs.mapInArrow(run, schema)
