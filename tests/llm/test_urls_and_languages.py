"""URL verdicts on a made-up web, and languages of held-out documents."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from ringlens.llm import languages
from ringlens.llm.languages import declared_language, identify, learn, visible_text
from ringlens.llm.url_filter import DAMPING, Rule, judge_urls, propagate
from pyspark.sql import functions as F

RULES = (Rule("allow", "good.org", "/"), Rule("block", "bad.net", "/"), Rule("allow", "bad.net", "/about/"))


def link(*hosts):
    return "<p>" + "".join(f'<a class="x" href="{h}">x</a>' for h in hosts)


def test_trust_follows_links_and_distrust_goes_back(spark):
    pages = [
        (1, "http://good.org/a?b", link("https://Fine.com/x", "/own", "//fine.com")), (2, "https://fine.com", link("http://further.com/")), (3, "x://further.com#a/b", None),
        (4, "http://www.bad.net/y#z", ""), (5, "http://bad.net/about/us", link("http://good.org")), (6, "http://farm.com/1/?q", link("http://www.bad.net/", "http://www.bad.net/2")),
        (7, "http://unknown.com/a", link()), (8, None, None), (9, "no address", ""), (9, "no address", ""), (10, "a://B.x?c://d/e", ""), (11, "http://notbad.net/", ""),
    ]
    judged = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'z' AS host", "'r' AS rule"), RULES).collect()
    assert sorted({(r["page_id"], r["host"], r["path"], r["rule"], r["verdict"]) for r in judged}) == [
        (1, "good.org", "/a", "good.org/", "allow"), (2, "fine.com", "", None, "allow"), (3, "further.com", "", None, "allow"), (4, "www.bad.net", "/y", "bad.net/", "block"),
        (5, "bad.net", "/about/us", "bad.net/about/", "allow"), (6, "farm.com", "/1/", None, "block"), (7, "unknown.com", "/a", None, "allow"), (8, "", "", None, "allow"),
        (9, "", "", None, "allow"), (10, "b.x", "", None, "allow"), (11, "notbad.net", "/", None, "allow"),
    ]
    assert len(judged) == len(pages)
    trust = {r["host"]: r["trust"] for r in judged}
    assert trust["good.org"] > trust["fine.com"] > trust["further.com"] > trust["unknown.com"] == 0
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string"), RULES).count() == 0


def test_long_chains_are_followed_beside_many_unlinked_seeds(spark):
    chain = ["bad.net", *(f"farm{i}.com" for i in range(12))]
    pages = [(f"http://{b}/", link(f"http://{a}/")) for a, b in zip(chain, chain[1:])] + [("http://bad.net/", ""), ("http://other.com/", "")]
    unlinked = spark.range(20_000).selectExpr("concat('http://s', id, '.bad.net/') AS url", "'' AS html")
    judged = judge_urls(spark.createDataFrame(pages, "url string, html string").union(unlinked), RULES)
    assert [r["host"] for r in judged.where("verdict = 'allow'").collect()] == ["other.com"]


def test_ranks_equal_a_dense_solution(spark):
    rng = random.Random(8)
    n = 40
    edges = {(kind, rng.randrange(n), rng.randrange(n)) for kind in ("trust", "distrust") for _ in range(120)}
    edges |= {("trust", i, 0) for i in range(n)}
    seeds = {"trust": {0: 0.75, 7: 0.25}, "distrust": {3: 1.0}}
    found = propagate(
        spark.createDataFrame([(k, f"h{a}", f"h{b}") for k, a, b in edges], "kind string, src string, dst string"),
        spark.createDataFrame([(k, f"h{h}", s) for k, of in seeds.items() for h, s in of.items()], "kind string, host string, seed double"),
    ).collect()
    for kind, of in seeds.items():
        moves = np.zeros((n, n))
        for k, a, b in edges:
            if k == kind:
                moves[b, a] = 1
        moves /= np.maximum(moves.sum(axis=0), 1)
        exact = np.linalg.solve(np.eye(n) - DAMPING * moves, (1 - DAMPING) * np.array([of.get(i, 0.0) for i in range(n)]))
        ranks = {r["host"]: r["rank"] for r in found if r["kind"] == kind}
        assert all(abs(ranks.get(f"h{i}", 0.0) - x) <= 1e-3 * x for i, x in enumerate(exact))


def test_probabilities_equal_bayes_by_hand(spark):
    known, slots = ["de", "en", "fr"], 1 << languages.SLOT_BITS
    model = np.log(np.random.default_rng(5).dirichlet(np.ones(slots), 3)).astype(np.float32)
    rows = [("ab" * (i % 40), (None, "de", "fr", "xx")[i % 4], (None, "a.x.de", "b.x.de", "y.fr", "z.org")[i % 5]) for i in range(60)]
    found = identify(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id long, text string, declared string, host string"), known, model)

    def named(name, right):
        return [math.log(right if x == name else (1 - right) / 2) if name in known else 0.0 for x in known]

    scores = []
    for text, declared, host in rows:
        data = text.encode()
        grams = [(int.from_bytes(data[i : i + 3], "little") * 0x9E3779B1 & 0xFFFFFFFF) >> (32 - languages.SLOT_BITS) for i in range(len(data) - 2)]
        weight = min(len(grams), languages.EVIDENCE) / max(len(grams), 1)
        parts = [weight * float(model[i][grams].astype(float).sum()) if grams else 0.0 for i in range(3)]
        suffix = languages.SUFFIXES.get((host or "").rsplit(".", 1)[-1])
        scores.append([a + b + c for a, b, c in zip(parts, named(declared, languages.DECLARED_RIGHT), named(suffix, languages.SUFFIX_RIGHT))])

    def shares(group, above):
        best = Counter(s.index(max(s)) for s, (_, _, host) in zip(scores, rows) if group(host))
        return [(best[i] + languages.SMOOTHING * above[i]) / (best.total() + languages.SMOOTHING) for i in range(3)]

    whole = shares(lambda h: True, [1 / 3] * 3)
    for r in found.collect():
        host, prior = rows[r["id"]][2], whole
        if host:
            domain = host.split(".")[-2:]
            prior = shares(lambda h: h == host, shares(lambda h: h and h.split(".")[-2:] == domain, whole))
        fused = [math.exp(s) * p for s, p in zip(scores[r["id"]], prior)]
        assert r["language"] == known[fused.index(max(fused))]
        assert abs(r["probability"] - max(fused) / sum(fused)) < 1e-6


def test_held_out_documents_and_other_evidence(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).where("lang IS NOT NULL AND length(text) > 40")
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    known, model = learn(docs.where(half == 0))
    rows = docs.where(half == 1).select("lang", "text", F.lit(None).cast("string").alias("declared"), F.lit(None).cast("string").alias("host"))
    found = identify(rows, known, model).collect()
    assert sum(r["lang"] == r["language"] for r in found) >= 0.97 * len(found)
    odd = [("a", "", "fr", None), ("b", None, None, "shop.example.de"), ("c", "", "xx", "x.fr"), *[("d", "", "es", "foro.example.net")] * 30, ("e", "", None, "foro.example.net"), ("f", "", None, "www.example.net")]
    found = {r["name"]: r["language"] for r in identify(spark.createDataFrame(odd, "name string, text string, declared string, host string"), known, model).collect()}
    assert found == {"a": "fr", "b": "de", "c": "fr", "d": "es", "e": "es", "f": "es"}
    assert identify(rows.limit(0), known, model).count() == 0
    assert identify(rows.limit(3), *learn(docs.limit(0))).where("language IS NULL").count() == 3


def test_every_language_is_learnt(spark, monkeypatch):
    monkeypatch.setattr(languages, "HELD", 7)
    monkeypatch.setattr(languages, "SCORES", 1000)
    rng = random.Random(3)
    # 260 made-up languages, each with words of its own; the last ones have the fewest texts
    words = {f"l{i:03}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(12)] for i in range(260)}
    rows = [(" ".join(rng.choices(w, k=30)), name) for i, (name, w) in enumerate(words.items()) for _ in range(1 + (i < 200))]
    names, model = learn(spark.createDataFrame([*rows, (None, "none"), ("a text", None)], "text string, lang string"))
    assert names == [*words, "none"] and model.shape[0] == 261
    unseen = [(" ".join(rng.choices(w, k=15)), name, None, f"{name}.example.org") for name, w in words.items()]
    found = identify(spark.createDataFrame(unseen, "text string, lang string, declared string, host string"), names, model).collect()
    assert len(found) == 260 and all(r["language"] == r["lang"] for r in found)


@pytest.mark.parametrize("html,text,lang", [
    ('<html class="a" lang="de-AT"><style>p{}</style><script>var x="<p>";</script><!-- c --><p>Guten<br>Tag', "Guten Tag", "de"), ("", "", None), (None, "", None), ("<p>a", "a", None),
])
def test_page_texts_and_declarations(spark, html, text, lang):
    row = spark.createDataFrame([(html,)], "html string").select(visible_text(F.col("html")).alias("t"), declared_language(F.col("html")).alias("l")).first()
    assert (" ".join((row["t"] or "").split()), row["l"]) == (text, lang)
