"""Filter audit, phrase mining and byte-pair coding against brute force and round trips, on small made-up tables."""

import os
import random
from collections import Counter
from itertools import permutations

import pytest
import regex

from matchday.llm import byte_pairs, filter_audit, phrases


def test_filter_audit_matches_applying_every_order(spark):
    pick = random.Random(5)
    rows = []
    for i in range(300):
        n = pick.choice([0, 20, 49, 50, 80])
        text = " ".join(pick.choice(["Word", "other", "UPPER", "a&b", "plain"]) + str(pick.randrange(pick.choice([3, 200]))) for _ in range(n))
        rows.append((i, pick.choice([text, text, None, "same text " * 30]), pick.choice(["a", "b", None, ""]), 1))
    rows += [(7, "same text " * 30, "a", 1), (None, "same text " * 30, "b", 1), (None, "only here", "c", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mask int")
    marks = [(i, pick.choice([0, 1, None]), pick.choice([0, 1])) for i in range(0, 300, 2)]
    labels = spark.createDataFrame(marks + [(None, 1, 1), (2, 1, 1)], "doc_id long, quality int, toxic int")
    good = {i for i, q, _ in marks if q} | {2}
    toxic = {i for i, _, t in marks if t} | {2}

    def fails(i, text):
        words, others = text.split(), [j for j, t, *_ in rows if (t or "") == text and j is not None]
        return {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": bool(others) and (i is None or min(others) < i),
        }

    own = {}
    for i, text, source, _ in rows:
        own.setdefault(source or "", []).append((i, fails(i, text or "")))
    expected = {}
    for part, members in own.items():
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone = [m for m in left if m[1][f]]
                left = [m for m in left if not m[1][f]]
                shapley[f] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(m[1][f] for m in members) - len(gone), sum(m[1][f] and sum(m[1].values()) == 1 for m in members),
                    sum(m[0] in good for m in gone), sum(m[0] in toxic for m in gone),
                ]
        for (p, order, step), x in expected.items():
            if p == part:
                x.append(shapley[order[step - 1]])
    found = filter_audit.audited_documents(docs, labels).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in found} == expected and len(found) == len(expected) == 4 * 600
    assert filter_audit.audited_documents(docs.limit(0), labels).count() == 0


def test_fair_shares_are_exact_for_large_counts():
    shares = filter_audit.FairShares(3)
    big = 10**15
    # The first filter removes all rows, the others the same seven: each of them comes first in two of the six orders.
    assert shares([0, big, 7, big, 7, big, 7, big]) == [6 * big - 28, 14, 14]


def brute_phrases(rows, least, top):
    """Phrases by counting every run of words of every text."""
    totals, runs = {}, {}
    for text, lang in rows:
        own = runs.setdefault(lang or "und", Counter())
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in regex.split(r"[.,;:!?\x0A-\x0D]", text):
            words = regex.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] = totals.get(lang or "und", 0) + len(words)
            own.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in runs.items():
        found = []
        for p, a in f.items():
            if len(p) > 1 and a >= least:
                if any(len(q) > len(p) and b >= least and 2 * b >= a and p in (q[:2], q[1:]) for q, b in f.items()):
                    continue
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def test_phrases_match_counting_every_run(spark, monkeypatch):
    monkeypatch.setattr(phrases, "HELD", 50)
    pick = random.Random(3)
    words = ["New", "York", "city", "the", "of", "river", "É", "x\x1cy", "zurück", "a"]
    rows = [(" ".join(pick.choices(words, weights=range(1, 11), k=40)) + pick.choice([". ", "\n", "\t"]) + "New York city", pick.choice(["en", "de", None])) for _ in range(120)]
    rows += [(None, "en"), ("", None), (" .,; \n", "fr"), ("hot pair " * 400, "en"), ("hot pair " * 400, "en"), ("ein\vWort\fhier\rda", "de")]
    docs = spark.createDataFrame([(t, lang, 1) for t, lang in rows], "text string, lang string, slot int")
    expected = brute_phrases(rows, 10, 25)
    for budget in (10**6, 200):  # few groups, then hot first words that are dealt to several
        assert sorted(map(tuple, phrases.collocations(docs, top=25, budget=budget).collect())) == expected
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_phrase_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 10**12 - 7, 10**12 + 3, 10**12 + 9
    found = phrases.scored(
        spark.createDataFrame([("en", "x y", a)], "lang string, phrase string, f long"),
        spark.createDataFrame([("en", "x", l), ("en", "y", r)], "lang string, phrase string, f long"),
    ).first()
    assert (found.a, found.l, found.r, found.score) == (a, l, r, 10**6 * a * a // (l * r))


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_long_texts_get_the_ids_of_their_matches(ranks, monkeypatch):
    with open(ranks, "rb") as f:
        coder = byte_pairs.BytePairs(f.read())
    pick = random.Random(2)
    parts = ["it's", " don'", "t", "12", " 345", "  ", "\n\n ", " ", "　 ", "é", "зима", "_", "--", " ?!", "。", "字", "\x1c", "²", "á", " "]
    monkeypatch.setattr(byte_pairs, "SPAN", 20)
    for _ in range(300):
        text = "".join(pick.choices(parts, k=80))
        assert coder.encode(text).tolist() == coder.split.encode_ordinary(text)
    monkeypatch.undo()
    # Runs of white space and words far longer than the pattern matcher takes at once.
    for text in (" " * 1_500_000 + "x", "x" + "\n" * 1_200_000, "a b " + " \n" * 600_000 + "\tend", "ab" * 500_000, " " * 10_000 + "5"):
        ids = coder.encode(text)
        assert coder.decode(ids.tolist()) == text.encode()
    short = " " * 9_000 + "x y"
    longer = " " * 12_000 + "x y"
    assert coder.encode(longer)[-2:].tolist() == coder.split.encode_ordinary(short)[-2:]


def test_token_ids_decode_to_the_same_bytes(spark, ranks):
    texts = ["It's 5%, é зима 字 \U0001f600", None, "", "<|endoftext|> \x00 \n\n", "word " * 60_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    coder = byte_pairs.ByteCoder(spark, ranks)
    found = {r.doc_id: r for r in docs.select("doc_id", coder.ids("text").alias("ids")).select("*", coder.decoded("ids").alias("data")).collect()}
    with open(ranks, "rb") as f:
        direct = byte_pairs.BytePairs(f.read()).split
    for i, t in enumerate(texts):
        assert found[i].ids == direct.encode_ordinary(t or "") and bytes(found[i].data) == (t or "").encode()
    assert docs.limit(0).select(coder.ids("text")).count() == 0
