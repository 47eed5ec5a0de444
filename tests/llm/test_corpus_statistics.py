"""Filter audit, collocations and quality scores against plain versions. All texts are made up."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from spreadledger.llm import collocations as counting
from spreadledger.llm.collocations import collocations
from spreadledger.llm.filter_audit import audit_filters, positional_popcounts
from spreadledger.llm.quality import fit_quality, learn_quality, score_quality, spread_passages

DOCUMENTS = "doc_id long, text string, lang string, source string, part string"
LABELS = "doc_id long, quality int, toxic int, text string"


def _lower(text):
    return re.sub("[A-Z]", lambda found: found[0].lower(), text or "")


def _phrases(rows, least, longest, per_language):
    """Every phrase counted one by one."""
    counts, words = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", _lower(text)):
            own = re.findall("[^ \t]+", piece)
            words[lang] += len(own)
            counts.update((lang, tuple(own[i : i + k])) for k in range(1, longest + 1) for i in range(len(own) - k + 1))
    known = {key: n for key, n in counts.items() if len(key[1]) > 1 and n >= least}
    inside = {(lang, p[i:j]) for (lang, p), n in known.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and n >= known[lang, p[i:j]]}
    found = defaultdict(list)
    for (lang, p), n in known.items():
        if (lang, p) not in inside:
            score, cut = min((1000 * n * words[lang] // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p)))
            found[lang].append((-score, -n, " ".join(p).encode(), n, counts[lang, p[:cut]], counts[lang, p[cut:]], words[lang], score))
    return {(lang, rank, row[2].decode(), *row[3:]) for lang, rows in found.items() for rank, row in enumerate(sorted(rows)[:per_language], 1)}


ODD_TEXTS = [
    (1, "New York. New York is in New York, not in new\tyork!", "en", "web", "x"),
    (2, "new york is in new york", "en", None, "x"),
    (2, "new york is in new york", "en", None, "x"),
    (3, None, "en", "web", "x"),
    (4, "", None, "", "x"),
    (5, "é é é É é é ß \x00 ß \x00", None, "", "x"),
    (6, " a b a b a b\r\na b ;a b", "und", "web", "x"),
    (7, "new york is in new york is " * 3000, "en", "web", "x"),
]


@pytest.mark.parametrize(("least", "per_language"), [(2, 5), (4, 2000)])
def test_phrases_equal_a_plain_count(spark, least, per_language):
    found = {tuple(row) for row in collocations(spark.createDataFrame(ODD_TEXTS, DOCUMENTS), least, 5, per_language).collect()}
    assert found == _phrases(ODD_TEXTS, least, 5, per_language)


class Sent:
    """What tasks read of a broadcast value."""

    def __init__(self, value):
        self.value = value


def _filter(batches, least, longest):
    bits = np.zeros((1 << counting.GROUP_BITS, 1 << (counting.FILTER_BITS - counting.GROUP_BITS - 3)), np.uint8)
    rows = [row for batch in counting._hash_counts(longest)(iter(batches)) for row in zip(*batch.to_pydict().values())]
    for part in {row[0] for row in rows}:
        own = [pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([counts])], names=["part", "counts"]) for p, counts in rows if p == part]
        (marks,) = counting._frequent_places(least)(iter(own))
        bits[part] = np.frombuffer(marks.column("marks")[0].as_py(), np.uint8)
    return bits.reshape(-1)


@pytest.mark.parametrize("least", [20, 300])
def test_tasks_pass_on_frequent_phrases_only(monkeypatch, least):
    """All pairs of ten words are frequent here, most longer phrases are not."""
    words = np.random.default_rng(1).choice(list("abcdefghij"), 4000)
    text = " ".join(words) + "." + " x y z" * 400
    batches = [pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array([part])], names=["lang", "text"]) for part in (text, text)]
    bits = _filter(batches, least, 5)
    monkeypatch.setattr(counting, "HELD_HASHES", 1000)
    assert (_filter(batches, least, 5) == bits).all()

    counts = Counter()
    for own in (list(words), ["x", "y", "z"] * 400):
        counts.update(" ".join(own[i : i + k]) for k in range(1, 6) for i in range(len(own) - k + 1))
    expected = {phrase: 2 * n for phrase, n in counts.items() if 2 * n >= min(least, 255)} | {None: 2 * (4000 + 1200)}
    found = [row for batch in counting._phrase_counts(Sent(bits), 5)(iter(batches)) for row in zip(*batch.to_pydict().values())]
    assert {phrase: n for _, phrase, n in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("held", [200, 1000])
def test_a_task_adds_to_the_phrases_it_has_met(monkeypatch, held):
    """Sixty shards of the same phrases, and of rare ones that fill up the smaller table."""
    monkeypatch.setattr(counting, "SHARD_BYTES", 1)
    monkeypatch.setattr(counting, "HELD_PHRASES", held)
    texts = [f"a b c d e f g. x{i} y{i} z{i}" for i in range(60)]
    batches = [pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array([text])], names=["lang", "text"]) for text in texts]
    everything = np.full(1 << (counting.FILTER_BITS - 3), 255, np.uint8)
    found = [row[1:] for batch in counting._phrase_counts(Sent(everything), 3)(iter(batches)) for row in zip(*batch.to_pydict().values())]

    counts = Counter({None: 600})
    for own in (piece.split() for text in texts for piece in text.split(".")):
        counts.update(" ".join(own[i : i + k]) for k in range(1, 4) for i in range(len(own) - k + 1))
    sums = Counter()
    for phrase, n in found:
        sums[phrase] += n
    assert sums == counts
    assert len(found) == len(counts)


def test_rows_of_phrases_do_not_grow_with_the_parts_of_a_corpus(spark):
    texts = spark.range(0, 64, 1, 64).selectExpr("'en' AS lang", "'new york is in new york' AS text")
    found = counting._frequent_phrases(texts, 10, 5).groupBy("phrase").agg({"n": "sum", "*": "count"}).collect()
    assert {row["phrase"]: row["sum(n)"] for row in found}["new york"] == 128
    assert max(row["count(1)"] for row in found) <= counting.TASKS_PER_CORE * spark.sparkContext.defaultParallelism < 64


def test_no_documents_have_no_phrases_and_no_audit(spark):
    nothing = spark.createDataFrame([], DOCUMENTS)
    assert collocations(nothing).count() == 0
    assert audit_filters(nothing, spark.createDataFrame([], LABELS)).count() == 0


def test_popcounts_equal_a_plain_count():
    random = np.random.default_rng(3)
    words, groups = random.integers(0, 1 << 32, 1000, np.uint32), random.integers(0, 7, 1000)
    plain = np.stack([((words[groups == g][:, None] >> np.arange(32, dtype=np.uint32)) & 1).sum(axis=0) for g in range(8)])
    assert (positional_popcounts(words, groups, 8) == plain).all()


def test_audit_equals_applying_the_filters_one_after_another(spark):
    varied = " ".join(f"word{i}" for i in range(60))
    texts = ODD_TEXTS + [(10, varied, "en", "web", "x"), (11, varied, "en", "b", "x"), (12, varied + " A" * 40, "en", "b", "x"), (13, varied + " $", "en", "b", "x")]
    labels = [(10, 1, 0, "x"), (11, 1, 1, "x"), (12, 1, 0, "x"), (13, None, 1, "x"), (99, 1, 1, "x")]
    smallest = {}
    for doc, text, *_ in sorted(texts, key=lambda row: row[0]):
        smallest.setdefault(text or "", doc)
    marks, rows = {doc: (quality == 1, toxic == 1) for doc, quality, toxic, _ in labels}, []
    for doc, text, _, source, _ in texts:
        text = text or ""
        words = [word for word in re.split("[ \t-\r]+", text) if word]
        fails = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), re.search("[#$%&*|]", text), smallest[text] < doc)
        rows.append((source or "", {name for name, failed in zip("ABCDE", fails) if failed}, *marks.get(doc, (False, False))))
    expected, removed = {}, Counter()
    for part in {row[0] for row in rows}:
        for order in permutations("ABCDE"):
            left = own = [row for row in rows if row[0] == part]
            for step, name in enumerate(order, 1):
                gone, left = [row for row in left if name in row[1]], [row for row in left if name not in row[1]]
                removed[part, name] += len(gone)
                failing = sum(name in row[1] for row in own)
                expected[part, "".join(order), step] = (len(left), len(gone), failing - len(gone), sum(row[1] == {name} for row in own), sum(row[2] for row in gone), sum(row[3] for row in gone))
    found = audit_filters(spark.createDataFrame(texts, DOCUMENTS), spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(row)[:3]: tuple(row)[3:9] for row in found} == expected
    assert all(row.shapley == removed[row.part, row.filter_order[row.step - 1]] for row in found)


def test_quality_is_learned_from_labels_and_holds_for_unseen_texts(spark):
    random = np.random.default_rng(5)
    good = lambda: " ".join("".join(random.choice(list("aeioulnrst"), 5)) for _ in range(150))
    bad = lambda: good()[:300] + "\n" + "BUY!! NOW!! " * 60
    texts = [(i, bad() if i % 3 == 0 else good(), "en", "web", "x") for i in range(240)]
    labels = [(i, int(i % 3 > 0), 0, "x") for i in range(160)] + [(0, 7, 0, "x"), (None, 1, 0, "x")]
    documents = spark.createDataFrame(texts + [(900, None, "en", "web", "x"), (901, "", "en", "web", "x"), (902, good() * 400, "en", "web", "x")], DOCUMENTS)
    model = learn_quality(documents, spark.createDataFrame(labels, LABELS))
    scores = {row.doc_id: row.score for row in documents.select("doc_id", score_quality("text", model).alias("score")).collect()}
    assert sum((scores[i] >= 0.5) == (i % 3 > 0) for i in range(160, 240)) >= 76
    assert scores[900] == scores[901] and all(0 <= score <= 1 for score in scores.values())
    assert scores[902] >= 0.5


def test_without_labels_every_text_scores_one_half(spark):
    documents = spark.createDataFrame(ODD_TEXTS, DOCUMENTS)
    model = learn_quality(documents, spark.createDataFrame([], LABELS))
    assert model is None and fit_quality([]) is None
    assert {row[0] for row in documents.select(score_quality("text", model)).collect()} == {0.5}


def test_passages_are_taken_from_all_over_a_text():
    assert spread_passages(b"") == [b""]
    text = bytes(range(256)) * 40
    passages = spread_passages(text)
    assert len(passages) == 8 and text.startswith(passages[0]) and text.endswith(passages[-1])
