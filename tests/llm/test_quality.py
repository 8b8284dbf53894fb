"""Quality counts against plain Python; the verdict on made-up good and junk texts."""

import math
import random
import re
from collections import Counter

from samples import documents, words

from ringlens.llm.quality import judge


def counts(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = Counter(tuple(found[i : i + 3]) for i in range(len(found) - 2))
    repeated = {i + k for i in range(len(found) - 2) if runs[tuple(found[i : i + 3])] > 1 for k in range(3)}
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_of_odd_and_ordinary_texts(spark):
    rows = documents(families=4)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "7 AS n_words", "'kept' AS kept")
    labels = spark.createDataFrame([(1, 1), (4, 1), (None, 1), (7, 0)], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in judge(docs, labels).collect()}
    for doc_id, text in rows:
        r, c = found[doc_id], counts(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == c
        assert r["base_failed"] == (c[0] < 50 or 100 * c[4] > 50 * c[0])
        assert not (r["base_failed"] and r["kept"])


def slots(text):
    """The hashed runs of four bytes of a text."""
    data = (text or "").encode()
    return [(int.from_bytes(data[i : i + 4], "little") * 0x9E3779B1 & 0xFFFFFFFF) >> 16 for i in range(len(data) - 3)]


def test_scores_equal_a_plain_likelihood_ratio(spark):
    rows = documents(families=3)
    good = {doc_id for doc_id, _ in rows[::4]}
    corpus = Counter(s for _, text in rows for s in slots(text))
    target = Counter(s for doc_id, text in rows if doc_id in good for s in slots(text))
    size = 1 << 16

    def ratio(s):
        return math.log((target[s] + 1) / (target.total() + size)) - math.log((corpus[s] + 1) / (corpus.total() + size))

    labels = spark.createDataFrame([(doc_id, 1) for doc_id in good], "doc_id long, quality int")
    found = {r["doc_id"]: r["score"] for r in judge(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), labels).collect()}
    for doc_id, text in rows:
        grams = slots(text)
        assert abs(found[doc_id] - sum(map(ratio, grams)) / max(len(grams), 1)) < 1e-5


def test_junk_is_rejected_and_unseen_good_text_kept(spark):
    rng = random.Random(3)
    good = [" ".join(words(rng, 120)) for _ in range(60)]
    junk = [" ".join(w.upper() + "$$$!!" for w in words(rng, 120)) for _ in range(10)]
    rows = list(enumerate(good + junk))
    labels = spark.createDataFrame([(i, 1) for i in range(30)] + [(65, 0)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in judge(spark.createDataFrame(rows, "doc_id long, text string"), labels).where("kept").collect()}
    assert kept == set(range(60))


def test_without_marked_documents_only_the_base_rules_reject(spark):
    docs = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(60))), (2, "few words")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r["kept"] for r in judge(docs, none).orderBy("doc_id").collect()] == [True, False]
    assert judge(docs.limit(0), none).count() == 0
