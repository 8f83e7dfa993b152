"""Source divergence against a plain version, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

from tickwise.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "text string, lang string, source string, term string, n long"  # two columns share names with inner ones


def _plain(rows, top):
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source, *_ in rows:
        text, lang, source = text or "", lang or "", source or ""
        terms = TERM.findall("".join(c.lower() if c.isascii() else c for c in text))
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
        sources[lang].add(source)
    out = set()
    for lang, own in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        share, of_lang = {s: shares(counts[lang, s]) for s in own}, shares(sum((counts[lang, s] for s in own), Counter()))
        differ = lambda p, q: (p - q) ** 2 // q
        for s in own:
            pairs = [(-sum(differ(share[s][t], share[o][t]) for t in kept), o.encode(), o) for o in own if o != s]
            terms = [(-differ(share[s][t], of_lang[t]), t.encode(), t) for t in kept if counts[lang, s][t] and share[s][t] > of_lang[t]]
            for part, found in (("pair", pairs), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(sorted(found), 1)}
    return out


def test_equals_the_plain_version_even_when_digests_clash(spark, monkeypatch):
    chance = random.Random(3)
    words = [f"{a}{b}" for a in ["Wort", "étude", "MOT", "x", "日本"] for b in "abcdefgh"]
    text = lambda: chance.choice([" ", "-", "7", "\n"]).join(chance.choices(words, weights=range(1, 41), k=chance.randrange(30)))
    rows = [(text(), chance.choice(["en", "de", None]), chance.choice(["s1", "s2", "ü", None]), "t", 1) for _ in range(150)]
    rows += [(None, "en", "silent", "t", 1), ("", "xx", "a", "t", 1), ("one", "xx", "b", "t", 1), (" ".join(words * 9), "en", "s1", "t", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    monkeypatch.setattr(divergence, "_PIECE", 200)  # long texts are counted in parts
    for digest_bits in (64, 4):
        found = divergence.source_divergence(docs, digest_bits, top=7)
        assert {tuple(r) for r in found.collect()} == _plain(rows, 7)
    assert divergence.source_divergence(docs.filter("false")).count() == 0
