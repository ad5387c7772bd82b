"""Sources compared by their words against a plain version of the rule. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from carepulse.llm import divergence

DOCS = "doc_id long, text string, lang string, source string, term int, prefix string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least, listed):
    docs = [(TERM.findall((text or "").translate(LOWER)), lang or "", source or "") for _, text, lang, source, *_ in rows]
    out = []
    for lang in {x[1] for x in docs}:
        own = [x for x in docs if x[1] == lang]
        seen = Counter(t for terms, *_ in own for t in set(terms))
        kept = {t for t, n in seen.items() if n >= least}
        uses = {source: Counter() for *_, source in own}
        for terms, _, source in own:
            uses[source].update(t for t in terms if t in kept)
        whole = sum(uses.values(), Counter())

        def share(counts, term):
            return 1 + 1_000_000_000 * (counts[term] + 5) // (sum(counts.values()) + 5 * len(kept))

        for source, counts in uses.items():
            pairs = [(-sum(abs(share(counts, t) - share(uses[x], t)) for t in kept), x.encode(), x) for x in uses if x != source]
            terms = [(share(whole, t) - share(counts, t), t.encode(), t) for t in kept if counts[t] and share(counts, t) > share(whole, t)]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:listed])):
                out += [(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)]
    return sorted(out)


def made_up_rows():
    random.seed(8)
    words = ["the", "The", "there", "therefore", "thereforeX", "thereforeY", "ça", "字", "x1y", "a-b", "ÉTÉ", "straße", "straßenbahn", "q" * 40, "\U0001f600"]
    rows = []
    for k in range(160):
        weights = [1 + (k * j) % 5 for j in range(len(words))]
        text = random.choice([" ", "\n", "_"]).join(random.choices(words, weights, k=random.randrange(12)))
        rows.append((k, text, random.choice(["en", "de", None]), random.choice(["a", "b", "ä", None]), 1, "p"))
    rows += [(200, None, "en", "empty", 1, "p"), (201, "rare words only", "xx", "one", 1, "p"), (202, "others here", "xx", "two", 1, "p")]
    return rows + rows[:20] + [(None, "the " * 3000, "en", "long", 1, "p")]


def test_sources_are_compared_as_by_the_plain_rule(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    assert sorted(map(tuple, divergence.source_divergence(docs, 6, 4).collect())) == plain(rows, 6, 4)
    monkeypatch.setattr(divergence, "BLOCK_SHARES", 20)
    assert sorted(map(tuple, divergence.source_divergence(docs, 6, 4).collect())) == plain(rows, 6, 4)


def test_short_pieces_give_the_same_counts(spark, monkeypatch):
    import pyarrow as pa

    rows = made_up_rows()
    batch = pa.RecordBatch.from_arrays([pa.array([x[k] or "" for x in rows]) for k in (1, 2, 3)], ["text", "lang", "source"])
    monkeypatch.setattr(divergence, "PIECE_BYTES", 100)
    found = Counter()
    for piece in divergence._counts(iter([batch])):
        for row in piece.to_pylist():
            if row["term"] is not None:
                found[row["lang"], row["source"], row["term"].decode()] += row["uses"]
    expected = Counter((x[2] or "", x[3] or "", t) for x in rows for t in TERM.findall((x[1] or "").translate(LOWER)))
    assert found == expected


def test_no_documents_give_no_rows(spark):
    assert divergence.source_divergence(spark.createDataFrame([], DOCS)).collect() == []
