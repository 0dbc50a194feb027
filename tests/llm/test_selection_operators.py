"""Phrases, resampling and url filters against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from loginlens.llm import phrases, resample as drawing
from loginlens.llm.phrases import collocations
from loginlens.llm.resample import draw_highest, feature_buckets, last_within, resample
from loginlens.llm.urls import ALLOW, BLOCK, host_reputation, judge_urls

ODD_TEXTS = [None, "", " \t ", "...", "Ab\u0000c ab\u0001 AB\u0000c, ab\u0001", "\u00c9t\u00e9 \u00e9t\u00e9\u2003x \u001c y", "one"]


def made_up_texts(seed: int, count: int, vocabulary: str = "a b c dd \u00e9 A") -> list[str]:
    pick = random.Random(seed)
    joints = [" ", " ", " ", "  ", "\t", ", ", ". ", "\n", " ; "]
    return ["".join(pick.choice(vocabulary.split()) + pick.choice(joints) for _ in range(pick.randrange(60))) for _ in range(count)]


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# ------------------------------------------------------------------ phrases


def plain_collocations(docs, least, top):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in re.split("[.,;:!?\n-\r]", fold(text)):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        rows = []
        common = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        for p, a in common.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and inside(q) and 100 * b >= 80 * a for q, b in common.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, sizes[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("least, top", [(3, 2000), (8, 5)])
def test_phrases_equal_a_plain_count(spark, least, top):
    docs = [(lang, text) for i, text in enumerate(made_up_texts(3, 120)) for lang in ["x", None, "y\u0001"][i % 3 :: 3]]
    docs += [("x", text) for text in ODD_TEXTS * 9] + [("hot", "again and again and again")] * 200
    found = collocations(spark.createDataFrame(docs, "lang string, text string").repartition(7), least=least, top=top).collect()
    assert sorted(map(tuple, found)) == plain_collocations(docs, least, top)


def test_no_texts_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string, score double, total long")).count() == 0


def test_windows_do_not_depend_on_where_a_text_is_cut(monkeypatch):
    text = " ".join(made_up_texts(5, 30)).encode()
    whole = sum(phrases.word_windows(text, b"x", 4), [])
    monkeypatch.setattr(phrases, "STRETCH", 5)
    assert sum(phrases.word_windows(text, b"x", 4), []) == whole


# --------------------------------------------------------------- resampling


def features(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", fold(text))
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain_resample(docs, target, percent=25):
    bucket = lambda x: zlib.crc32(x.encode()) % 10_000
    s, t = (Counter(bucket(x) for text in texts for x in features(text)[1]) for texts in ([x for _, x in docs], target))
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t)))
    rows, allowed = [], []
    for i, (doc_id, text) in enumerate(docs):
        words, found = features(text)
        weight = sum(gain(bucket(x)) for x in found) // max(len(found), 1)
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(found), weight, score, None])
        if words >= 20:
            allowed.append((-score, math.inf if doc_id is None else doc_id, i))
    for rank, (_, _, i) in enumerate(sorted(allowed)[: percent * len(allowed) // 100], 1):
        rows[i][4] = rank
    return rows


def test_draw_equals_a_plain_one(spark):
    texts = made_up_texts(11, 300, "alpha Beta 42 \u00e9t\u00e9 x-ray it's gamma") + ODD_TEXTS
    docs = [(i * 7, text) for i, text in enumerate(texts)] + [(None, texts[0] * 9)]
    target = ["alpha beta beta gamma", None, "\u00e9t\u00e9"]
    found = resample(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), spark.createDataFrame([(x,) for x in target], "text string"))
    order = lambda rows: sorted((tuple(r) for r in rows), key=repr)
    assert order(found.collect()) == order(plain_resample(docs, target))


def test_tied_and_repeated_rows_are_drawn_to_the_exact_number(spark):
    rows = [(i % 50, 1.0, i // 100) for i in range(400)] + [(None, 1.0, 0)] * 3
    scores = spark.createDataFrame([(d, int(s), n) for n, (d, _, s) in enumerate(rows)], "doc_id long, score long, _row long")
    for count in (0, 1, 57, 100, 101, 399, 403, 500):
        drawn = sorted((r.rank, r.score, r.doc_id) for r in draw_highest(scores, scores.score >= 0, count).collect() if r.rank)
        best = sorted(((-s, 99 if d is None else d) for d, _, s in rows))[:count]
        assert [x[0] for x in drawn] == list(range(1, len(best) + 1))
        assert [(-s, 99 if d is None else d) for _, s, d in drawn] == best


def test_bisection_counts_rows_up_to_a_value(spark):
    values = [-5, 3, 3, 3, 9, 10**15]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    last = [max((v for v in values if sum(x <= v for x in values) <= most), default=None) for most in range(7)]
    found = [last_within(rows, "v", most) for most in range(7)]
    for most, (want, got) in enumerate(zip(last, found)):
        assert sum(x <= got for x in values) <= most if want is not None else got is None
        assert want is None or sum(x <= got for x in values) == sum(x <= want for x in values)
    assert last_within(rows.filter("v is null"), "v", 3) is None


def test_features_do_not_depend_on_where_a_text_is_cut(monkeypatch):
    text = " ".join(made_up_texts(8, 20)).encode()
    counts = lambda: (sum(n for n, _ in feature_buckets(text, 97)), Counter(b for _, found in feature_buckets(text, 97) for b in found.tolist()))
    whole = counts()
    monkeypatch.setattr(drawing, "STRETCH", 7)
    assert counts() == whole


def test_nothing_is_drawn_from_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, score long, rank string")
    assert resample(none, none).count() == 0


# -------------------------------------------------------------- url filters

RULES = [(ALLOW, "org/"), (BLOCK, "example.org/es/"), (BLOCK, "com/de/"), (ALLOW, "com/fr/")]


def plain_verdicts(urls):
    """Host, path and the fitting rule with its verdict."""
    out = []
    for url in urls:
        _, mark, rest = (url or "").partition("://")
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = fold(host)
        fits = [(len(r), r, v) for v, r in RULES if f".{host}".endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
        out.append((host, path, *(max(fits)[1:] if fits else (None, None))))
    return out


def test_rules_and_parts_of_urls(spark):
    urls = [
        None, "", "example.org/es/", "https://EXAMPLE.org/es/1?x#y", "http://a.example.org/en", "http://notexample.org", "http://x.org?/es/", "//x.com/de/",
        "ftp://a://b/c", "http://shop.com/de/ab\ncd", "http://shop.com/fr/", "http://\u00c4.com/DE/", "http://org/", "http://u@h.co.uk:80/x",
    ]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    rows = {r.page_id: r for r in judge_urls(pages, RULES).collect()}
    for i, (host, path, rule, verdict) in enumerate(plain_verdicts(urls)):
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule)
        assert verdict in (None, rows[i].verdict) and rows[i].verdict in (ALLOW, BLOCK)


def test_unruled_pages_follow_their_host_and_domain(spark):
    site = lambda host, bad, good: [f"http://{host}/de/{i}" for i in range(bad)] + [f"http://{host}/fr/{i}" for i in range(good)]
    urls = site("a.junk.com", 60, 0) + site("b.junk.com", 40, 2) + site("fine.com", 1, 90) + site("w.good.com", 0, 50)
    asked = {"http://a.junk.com/x": BLOCK, "http://new.junk.com/x": BLOCK, "http://fine.com/x": ALLOW, "http://new.good.com/": ALLOW, "http://unknown.net/": ALLOW}
    pages = spark.createDataFrame([(i, u, 1.0) for i, u in enumerate([*urls, *asked, *asked])], "page_id long, url string, share double")
    found = [r.verdict for r in judge_urls(pages, RULES).orderBy("page_id").collect()]
    assert found[len(urls) :] == [*asked.values()] * 2


def test_reputation_equals_a_plain_version(spark):
    hosts = [("a.x.com", 10, 9), ("b.x.com", 30, 3), ("c.x.com", 0, 0), ("y.com", 8, 8), ("s.y.co.uk", 5, 1), ("", 0, 0)]
    domain = {"a.x.com": "x.com", "b.x.com": "x.com", "c.x.com": "x.com", "y.com": "y.com", "s.y.co.uk": "y.co.uk", "": ""}
    suffix = {"x.com": "com", "y.com": "com", "y.co.uk": "co.uk", "": ""}

    def level(groups, parent_of, share):
        beyond = pairs = 0.0
        for g, (n, k) in groups.items():
            m = share[parent_of[g]]
            beyond += (k - n * m) ** 2 - n * m * (1 - m)
            pairs += n * (n - 1) * m * (1 - m)
        strength = 1 / min(0.5, max(0.001, beyond / pairs if pairs else 0.001)) - 1
        return strength, {g: (k + strength * share[parent_of[g]]) / (n + strength) for g, (n, k) in groups.items()}

    def total(groups, parent_of):
        out = defaultdict(lambda: (0, 0))
        for g, (n, k) in groups.items():
            out[parent_of[g]] = (out[parent_of[g]][0] + n, out[parent_of[g]][1] + k)
        return dict(out)

    by_host = {h: (n, k) for h, n, k in hosts}
    by_domain = total(by_host, domain)
    by_suffix = total(by_domain, suffix)
    root = dict.fromkeys(by_suffix, "all")
    everything = total(by_suffix, root)["all"]
    _, share = level(by_suffix, root, {"all": (everything[1] + 1) / (everything[0] + 2)})
    _, share = level(by_domain, suffix, share)
    strength, share = level(by_host, domain, share)
    found = {r.host: r for r in host_reputation(spark.createDataFrame(hosts, "host string, labelled long, good long")).collect()}
    for host, n, _ in hosts:
        assert found[host].share == pytest.approx(share[host])
        assert found[host].upper == pytest.approx(min(1, share[host] + 1.645 * math.sqrt(share[host] * (1 - share[host]) / (n + strength + 1))))


def test_no_pages_give_no_verdicts(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, host string"), RULES).count() == 0
