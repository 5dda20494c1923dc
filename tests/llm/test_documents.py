"""Every document job against a plain recomputation of what it promises, on clean and odd tables."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tripflow.llm import backoff_model, curriculum, jobs

LOWER = {i: i + 32 for i in range(65, 91)}
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root: Path) -> str:
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def docs(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]


def _words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def _rows(frame) -> list[dict]:
    return [r.asDict(recursive=True) for r in frame.collect()]


def _crc(doc_id) -> int:
    return zlib.crc32(str(doc_id).encode())


def test_language_of_held_out_documents(spark, folder, docs):
    found = {r["doc_id"]: r for r in _rows(jobs.document_languages(spark, folder))}
    assert len(found) == len(docs)
    right = total = 0
    for doc in docs:
        row = found[doc["doc_id"]]
        assert row["held_out"] == (_crc(doc["doc_id"]) % 4 == 2) and 0 <= row["score"] <= 1
        if not any(c.isalpha() for c in doc["text"] or ""):
            assert row["lang_pred"] == "und"
        elif row["held_out"] and doc["lang"]:
            right, total = right + (row["lang_pred"] == doc["lang"]), total + 1
    assert right / total > 0.98


def test_similar_groups_match_all_pairs(spark, folder, docs):
    sets = {}
    for doc in docs:
        words = _words(doc["text"])
        sets[doc["doc_id"]] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    holders = defaultdict(list)
    for doc_id, shingles in sets.items():
        for shingle in shingles:
            holders[shingle].append(doc_id)
    same = Counter((a, b) for ids in holders.values() for a in ids for b in ids if a < b)
    root = {doc_id: doc_id for doc_id in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for (a, b), n in same.items():
        if 100 * n >= 85 * (len(sets[a]) + len(sets[b]) - n):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in _rows(jobs.similar_groups(spark, folder))}
    assert found == {d: (len(s), find(d)) for d, s in sets.items()}


def test_scores_and_their_baseline(spark, folder, docs):
    found = {r["doc_id"]: r for r in _rows(jobs.text_scores(spark, folder))}
    counts = Counter()
    for doc in docs:
        if _crc(doc["doc_id"]) % 5 != 1:
            counts.update([*_words(doc["text"]), None])
    total = counts.total()
    model = base = 0.0
    for doc in docs:
        tokens, row = [*_words(doc["text"]), None], found[doc["doc_id"]]
        assert (row["n_tokens"], row["train_tokens"]) == (len(tokens), total)
        assert row["n_known"] == sum(t in counts for t in tokens)
        expected = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens)
        assert row["base_score"] == pytest.approx(expected, rel=1e-9)
        assert row["score"] < 0
        if row["held_out"]:
            model, base = model + row["score"], base + row["base_score"]
    assert model > base


def test_licence_phrases(spark, folder, docs):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    found = {r["doc_id"]: r for r in _rows(jobs.licence_labels(spark, folder))}
    notices = 0
    for doc in docs:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (doc["text"] or "").translate(LOWER))
        places, labels = [], set()
        for phrase, label in phrases.items():
            parts = phrase.split()
            hits = [i for i in range(len(words)) if words[i:i + len(parts)] == parts]
            places += hits
            labels |= {label} if hits else set()
        row = found[doc["doc_id"]]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == (min(places, default=None), max(places, default=None))
        assert row["base_labels"] == ",".join(sorted(labels)) and labels <= set(row["labels"].split(","))
        assert (row["score"] > 0) == bool(row["labels"])
        notices += row["labels"] != row["base_labels"]
    assert notices


def test_token_files_hold_the_encoded_texts(spark, folder, docs):
    tokenizer = Tokenizer.from_str(jobs.default_tokenizer())
    found = {r["doc_id"]: r for r in _rows(jobs.encoded_documents(spark, folder))}
    start = 0
    for doc in sorted(docs, key=lambda d: d["doc_id"]):
        ids = np.array([*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert found[doc["doc_id"]] == {
            "doc_id": doc["doc_id"], "start": start, "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids.tobytes())}
        start += len(ids)


def test_equal_texts(spark, folder, docs):
    groups = defaultdict(list)
    for doc in docs:
        groups[(doc["text"] or "").translate(LOWER)].append(doc["doc_id"])
    expected = {d: (max(ids), len(ids), d == max(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for d in ids}
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"])
             for r in _rows(jobs.equal_texts(spark, folder))}
    assert found == expected


def test_source_mix_meets_its_targets(spark, folder, docs):
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(_words(doc["text"]))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    targets, left, open_ones = {}, 1.5 * sizes.total(), set(order)
    while True:
        share = {s: left * weights[s] / sum(weights[o] for o in open_ones) for s in open_ones}
        full = {s for s in open_ones if share[s] > 2 * sizes[s]}
        if not full:
            break
        for s in full:
            targets[s], left = 2.0 * sizes[s], left - 2 * sizes[s]
        open_ones -= full
    targets |= share
    source = {d["doc_id"]: d["source"] for d in docs}
    taken, rows = Counter(), _rows(jobs.source_mix(spark, folder))
    assert len(rows) == len(docs)
    largest = Counter()
    for row in rows:
        own = source[row["doc_id"]]
        assert row["source_size"] == sizes[own] and row["target"] == pytest.approx(targets[own], rel=1e-9)
        assert row["taken"] <= 2 * row["size"] and all(0 <= p <= 1 for p in row["positions"])
        taken[own] += row["taken"]
        largest[own] = max(largest[own], row["size"])
    for own in order:
        assert abs(taken[own] - targets[own]) <= largest[own] / 2 + 1
    assert sorted(map(str, rows)) == sorted(map(str, _rows(jobs.source_mix(spark, folder))))


def _luhn(digits: str) -> bool:
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def test_personal_spans(spark, folder, docs):
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and _luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    found, secrets, added = {r["doc_id"]: r for r in _rows(jobs.personal_spans(spark, folder))}, 0, 0
    for doc in docs:
        text, row, spans = doc["text"] or "", found[doc["doc_id"]], []
        for kind, (pattern, check) in kinds.items():
            own = [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text) if check(m[0])]
            assert row[f"n_{kind}"] == len(own)
            spans += own
        assert row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        listed = row["spans"].split(",") if row["spans"] else []
        assert set(spans) <= set(listed)
        extra = [text[int(a):int(b)] for kind, a, b in (s.split(":") for s in set(listed) - set(spans)) if kind == "secret"]
        secrets += len(re.findall(r"password=[0-9a-f]{16,}", text))
        added += sum(any(c.isdigit() for c in value) for value in extra)
        assert all(any(c.isdigit() for c in value) for value in extra)
    assert added >= 0.8 * secrets


def test_leaked_benchmark_items(spark, folder, docs):
    items = {r["item_id"]: r["text"] for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    expected = {(d["doc_id"], i) for d in docs for i, text in items.items() if text and d["text"] and text in d["text"]}
    found = {(r["doc_id"], r["item_id"]): r["overlap"] for r in _rows(jobs.benchmark_leaks(spark, folder))}
    assert expected <= set(found)
    assert all(found[pair] > 0.9 for pair in expected)
    assert len(found) <= len(expected) * 1.3 + 2


def test_curriculum_follows_its_ramp(spark):
    """Made-up documents: three sources of equal size."""
    rows = [(i, "one two three four", "abc"[i % 3]) for i in range(300)]
    mixed = curriculum.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    mean = {r["source"]: r["avg(position)"] for r in mixed.groupBy("source").avg("position").collect()}
    assert mean["a"] > 0.52 and abs(mean["b"] - 0.5) < 0.02 and mean["c"] < 0.48


def test_token_files_keep_the_training_order(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    due = curriculum.mixed_documents(docs).select("doc_id", "position").collect()
    corpus_pipeline.mix_sources(spark, docs, small_dir).write.parquet(f"{tmp_path}/mixed")
    index = corpus_pipeline.write_tokens(spark, spark.read.parquet(f"{tmp_path}/mixed"), small_dir).collect()
    rows = sorted(index, key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [r["doc_id"] for r in sorted(due, key=lambda r: r["position"])]
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(rows, rows[1:]))


def test_scores_depend_on_word_order(spark):
    """Made-up sentences: the same words in an order seen in training and in one never seen."""
    rows = [(i, True, f"the cat sat on the mat number{i}") for i in range(50)]
    rows += [(100, False, "the cat sat on the mat"), (101, False, "mat the on sat cat the")]
    docs = spark.createDataFrame(rows, "id long, training boolean, text string")
    found = {r["id"]: r for r in backoff_model.score_texts(docs, "training").collect()}
    assert found[100]["base_score"] == pytest.approx(found[101]["base_score"])
    assert found[100]["score"] > found[101]["score"] + 5
