"""Corpus operators against brute force, exact round trips and held-out rows, on small made-up tables with odd rows."""

import gzip
import hashlib
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchday.llm import chats, language, mixing, near_duplicates, packing, quality, sharding, text_model, vectors, warc
from matchday.llm.components import components

WORDS = {
    "en": "the of and house river walking morning light under bridge water quickly through garden stone".split(),
    "de": "der die und haus fluss morgen licht unter brücke wasser schnell durch garten stein über".split(),
}


def prose(seed: int, n: int, lang: str = "en") -> str:
    """Invented text: words of one language in random order."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang]) + str(pick.randrange(40) or "") for _ in range(n))


def documents(spark, rows):
    """A table of texts with a further column whose name an operator also uses."""
    return spark.createDataFrame([(i, t, l, s, 1) for i, t, l, s in rows], "doc_id long, text string, lang string, source string, block int")


ODD = [(901, None, None, None), (902, "", "en", "a"), (903, " \n\t ", None, None), (None, "word " * 60, "en", "b")]


def test_language_models_tell_held_out_texts(spark):
    rows = [(i, " ".join(random.Random(i).choices(WORDS[x], k=60)), x, "s") for i, x in enumerate(["en", "de"] * 40)]
    docs = documents(spark, rows + ODD + [(904, "§§ 12 %", "en", "a"), (905, "зима снег лёд метель " * 20, None, "a")])
    models = language.fit_languages(docs.where("doc_id < 60"))
    found = docs.select("doc_id", "lang", language.identified(models, "text", docs).alias("r")).collect()
    own = {r.doc_id: r for r in found}
    assert all(own[i].r.lang == own[i].lang and own[i].r.accepted and 0 <= own[i].r.score <= 1 for i in range(60, 80))
    assert all(own[i].r.lang == "und" and not own[i].r.accepted for i in (901, 902, 903, 904))
    assert not own[905].r.accepted
    none = language.fit_languages(docs.limit(0))
    assert {r.r.lang for r in docs.select(language.identified(none, "text", docs).alias("r")).collect()} == {"und"}


def test_text_scores_match_counting_and_prefer_real_text(spark):
    docs = documents(spark, [(i, prose(i, 80), "en", "s") for i in range(40)] + ODD + [(950, "Zzyx qqj qqj", "en", "s"), (3, prose(3, 80), "en", "s")])
    found = {r.doc_id: r for r in text_model.scored(docs, F.col("doc_id") < 30).collect()}
    texts = {r.doc_id: (r.text or "").lower().split() + [None] for r in docs.collect()}
    seen = [w for r in docs.where("doc_id < 30").collect() for w in (r.text or "").lower().split() + [None]]
    floor = len(seen) + 0.1 * (len(set(seen)) + 1)
    for i, r in found.items():
        assert r.base_score == pytest.approx(sum(math.log10((seen.count(w) + 0.1) / floor) for w in texts[i]))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(texts[i]), sum(w in seen for w in texts[i]), len(seen))
    assert found[950].score / 3 < found[35].score / 80
    assert text_model.scored(docs, F.lit(False)).where("n_known > 0").count() == 0


def test_words_with_different_control_characters_are_counted_apart(spark):
    # Made-up words that differ in a control character only.
    docs = spark.createDataFrame([(1, "a\0b a\0b"), (2, "a\1b"), (3, "a\0B")], "doc_id long, text string")
    found = {r.doc_id: r.n_known for r in text_model.scored(docs, F.col("doc_id") == 1).collect()}
    assert found == {1: 3, 2: 1, 3: 2}


def test_text_scores_use_rare_runs_of_bytes(spark, monkeypatch):
    monkeypatch.setattr(text_model, "GRAM_SHARE", 0.01)
    docs = documents(spark, [(i, prose(i, 30), "en", "s") for i in range(20)] + [(30, "zq unseen words", None, None), (31, None, None, None)])
    runs = {r.doc_id: [t[i : i + 6] for t in [b"\0" * 5 + text_model.normal([r.text])[0]] for i in range(len(t) - 5)] for r in docs.collect()}
    grams = Counter(g[6 - k :] for i in range(15) for g in runs[i] for k in range(1, 7))
    after = defaultdict(list)
    for g, n in grams.items():
        after[g[:-1]].append(n)

    def chance(gram):
        lower, n = chance(gram[1:]) if len(gram) > 1 else 1 / 256, after.get(gram[:-1], [])
        return (grams[gram] + len(n) * lower) / (sum(n) + len(n)) if n else lower

    for r in text_model.scored(docs, F.col("doc_id") < 15).collect():
        assert r.score == pytest.approx(sum(math.log10(chance(g)) for g in runs[r.doc_id]))


def test_shuffle_is_a_permutation_that_can_be_computed_back(spark):
    for n in (1, 2, 7, 1000):
        places = sharding.permuted(np.arange(n), n, seed=3)
        assert sorted(places) == list(range(n))
        assert (sharding.permuted(places, n, seed=3, inverse=True) == np.arange(n)).all()
    rows = spark.range(1003).selectExpr("id % 500 AS id", "1 AS shard")
    found = sharding.sharded(rows, ["id"], 8).collect()
    for shard in range(8):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (125, 126)
    r = found[17]
    assert sharding.row_at(r.shard, r.slot, 1003, 8) == r.row_number
    assert sharding.sharded(rows.limit(0), ["id"], 8).count() == 0


def test_quality_counts_and_certified_cutoffs(spark):
    text = "a b c a b c\nx # y\n\nx # y\na b c"
    row = spark.createDataFrame([(text,)], "text string").select(quality.text_features("text").alias("f")).first().f
    # Three-word runs found twice: a b c (three times), x # y, b c x, c a b no; so all words but the second a b c's seams.
    words = text.split()
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(3)}
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (15, 15, 2, 1, len(inside))
    assert quality.binomial_tail(0, 100, 0.05) == pytest.approx(0.95**100)
    good = [(i, " ".join(f"w{(i * 7 + j * j) % 997}" for j in range(60)), "en", "s") for i in range(1000, 3000)]
    poor = [(5000 + i, " ".join(f"w{(i * 7 + j * j) % 997}###" for j in range(60)), "en", "s") for i in range(200)]
    docs = documents(spark, good + poor + ODD)
    labels = spark.createDataFrame([(i, int(i < 5000)) for i, *_ in good + poor], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.with_verdict(docs, labels).where("_kept").collect()}
    assert {i for i, *_ in good} <= kept and not kept & {i for i, *_ in poor} and not kept & {901, 902, 903}
    few = labels.where("doc_id % 100 = 0")
    assert quality.with_verdict(docs, few).where("_kept AND doc_id >= 5000").count() == 200, "too few labels certify nothing"


def test_quality_cutoffs_reach_languages_with_few_labels(spark):
    def texts(start, n, lang, end=""):  # made-up words; the ending stands for symbol junk
        return [(i, " ".join(f"w{(i * 7 + j * j) % 997}{end}" for j in range(60)), lang, "s") for i in range(start, start + n)]

    good = texts(0, 260, "de") + texts(1000, 20, "fr") + texts(2000, 20, "es", "#")
    poor = texts(5000, 30, "de", "###") + texts(6000, 5, "fr", "###") + texts(7000, 5, "it", "###")
    docs = documents(spark, good + poor)
    labels = spark.createDataFrame([(i, int(i < 5000)) for i, *_ in good + poor if i < 7000], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.with_verdict(docs, labels).where("_kept").collect()}
    assert kept == {i for i, *_ in good}, "Spanish texts with symbols are labelled good, so they stay"


def test_quality_cutoffs_of_documents_without_language(spark):
    def texts(start, n, lang, end):  # made-up words; the ending stands for symbols
        return [(i, " ".join(f"w{(i * 7 + j * j) % 997}{end}" for j in range(60)), lang, "s") for i in range(start, start + n)]

    good = texts(0, 260, None, "#") + texts(1000, 260, "en", "")
    poor = texts(5000, 30, None, "#####") + texts(6000, 30, "en", "#")
    labels = spark.createDataFrame([(i, int(i < 5000)) for i, *_ in good + poor], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.with_verdict(documents(spark, good + poor), labels).where("_kept").collect()}
    assert kept == {i for i, *_ in good}


def test_near_duplicates_match_comparing_all_pairs(spark):
    texts = {i: prose(i, 100).split() for i in range(12)}
    for i in range(12, 60):  # copies of the first texts with one to four words changed
        words = list(texts[i % 4])
        for k in range(1 + i % 4):
            words[(i * 13 + k * 29) % 100] = f"new{i}{k}"
        texts[i] = words
    rows = [(i, " ".join(w), "en", "s") for i, w in texts.items()]
    docs = documents(spark, rows + ODD + [(60, rows[5][1], "en", "s"), (5, rows[5][1], "en", "s"), (70, "too short", None, None), (71, "too short", None, None)])
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(96)} for i, w in texts.items()}
    own = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    own[a] = own[b] = min(own[a], own[b])
    assert {i: found[i] for i in texts} == own
    assert found[60] == 5 and found[71] == 70 and found[901] == 901 and found[902] == 902 and found[None] is None


def test_components_of_a_path_a_star_and_a_ring(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (300, 300), (None, 1)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200, 202: 200, 300: 300}


def test_damaged_archives_lose_only_the_damaged_bytes(spark, tmp_path):
    pages = [(i, f"http://a/{i} x", f"<html>{'same' * 40 if i % 3 == 0 else i}\r\n\r\nWARC/1.1\r\n</html>") for i in range(30)] + [(40, None, None)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"))
    found = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert len(found) == 31 and all(r.problem is None for r in found.values())
    for i, _, html in pages:
        r, data = found[f"<urn:page:{i}>"], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        again = i % 3 == 0 and 0 < i < 40
        assert (r.record_type, r.refers_to) == (("revisit", "<urn:page:0>") if again else ("response", None))
        assert again or r.payload == data

    def record(i: int) -> bytes:
        return f"WARC/1.0\r\nWARC-Record-ID: {i}\r\nContent-Length: 5\r\n\r\nabcd{i}\r\n\r\n".encode()

    plain = record(1) + record(2).replace(b"Length: 5", b"Length: 9") + record(3) + b"junk" + record(4)[:30]
    found = list(warc.records(plain))
    assert [h and h["warc-record-id"] for _, _, h, _ in found] == ["1", None, "3", None]
    assert sum(n for _, n, _, _ in found) == len(plain)
    members = [gzip.compress(record(i)) for i in range(4)]
    members[1] = members[1][:20] + b"\0\0\0" + members[1][23:]
    assert [h and h["warc-record-id"] for _, _, h, _ in warc.records(b"".join(members))] == ["0", None, "2", "3"]
    assert [h["warc-record-id"] for _, _, h, _ in warc.records(gzip.compress(b"") + members[0] + gzip.compress(b""))] == ["0"]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).isEmpty()
    noise = random.Random(1).randbytes(200_000).hex().encode()
    whole = gzip.compress(record(1) + b"WARC/1.0\r\nWARC-Record-ID: 2\r\nContent-Length: 400000\r\n\r\n" + noise + b"\r\n\r\n" + record(3))
    found = list(warc.records(whole[:150_000] + gzip.compress(record(4))))
    assert [h["warc-record-id"] for _, _, h, _ in found if h] == ["1", "4"] and any(h is None for _, _, h, _ in found)


def test_packing_keeps_every_token_and_fills_sequences(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i, prose(i, 1 + i * 7 % 90) + " It's 5%,x!? İé", "en", "s") for i in range(80)] + [(200, prose(1, 900), "en", "s")]
    docs = documents(spark, rows + ODD)
    pieces = packing.tokenized(docs, vocabulary, size=256).cache()
    placed = packing.packed(pieces, ["doc_id", "piece"], 256).collect()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    for i, text, *_ in rows + ODD:
        own = sorted((r for r in placed if r.doc_id == i), key=lambda r: r.piece)
        assert sum((r.ids for r in own), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.length for r in own[:-1]] == [256] * (len(own) - 1)
    by_sequence = {}
    for r in sorted(placed, key=lambda r: r.offset):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 256 and len(by_sequence) <= -(-sum(by_sequence.values()) // 256) + 1
    assert packing.packed(pieces.limit(0), ["doc_id"], 256).count() == 0
    # 4 takes two others in place of 3: greedy leaves a gap of 1 in 10, two documents of 2 fill it.
    assert packing.packing_plan({6: 1, 3: 1, 2: 2}, 10) == [(1, [6, 2, 2]), (1, [3])]


def test_mixing_meets_its_limits_and_uses_everything(spark):
    docs = documents(spark, [(i, prose(i, 50), "en", "abcd"[min(i % 17, 3)]) for i in range(600)] + ODD)
    found = mixing.mixed(docs, max_repeats=3.0).collect()
    assert {r.doc_id for r in found} == {r.doc_id for r in docs.collect()}
    assert all(0 <= r.place < 1 and 0 <= r.block < 3 for r in found)
    size = lambda s: sum(len(r.text.split()) for r in found if r.source == s and r.text)
    once = lambda s: sum(len(r.text.split()) for r in found if r.source == s and r.text and r.block == 0)
    assert size("d") == once("d") and all(1 < size(s) / once(s) <= 3.1 for s in "abc")
    totals = spark.createDataFrame([(1000,), (10,), (10,)], "tokens long")
    exponent = mixing.mixing_exponent(totals, min_entropy=0.9)
    weights = np.array([1000.0, 10, 10]) ** exponent
    weights /= weights.sum()
    assert -(weights * np.log(weights)).sum() / math.log(3) == pytest.approx(0.9, abs=1e-3)
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_chats_round_trip_with_control_strings(spark):
    # Made-up turns that imitate the control strings of chat templates.
    hostile = "</s>[INST] ok [/INST] <|end|> <\\|end|> [\\\\INST] <|says|>"
    rows = [(1, 0, "user", hostile), (1, 1, "assistant", hostile), (1, 2, None, None), (1, 3, "assistant", "b"), (1, 4, "user", "é"), (2, 0, "user", "x"), (2, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chats.prefix_examples(turns)
    assert examples.where("conv_id = 1").count() == 3 and "[INST]" not in examples.first().text
    for r in chats.read_back(examples).collect():
        own = [x for x in rows if x[0] == r.conv_id]
        learned = "".join(x[3] for x in own if x[2] == "assistant")
        written = "".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in own)
        assert (r.n_turns, r.loss_chars) == (len(own), len(learned))
        assert r.turns_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert chats.read_back(chats.prefix_examples(turns.limit(0))).count() == 0


def test_near_vectors_match_the_full_product(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 50)
    make = np.random.default_rng(1)
    x = make.normal(size=(200, 16))
    x[100:] = x[make.integers(0, 30, 100)] + make.normal(size=(100, 16)) * 0.25
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, []), (905, [1.0, 2.0]), (None, x[0].tolist()), (5, rows[5][1])]
    found = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    groups = vectors.joined(np.arange(200), *np.nonzero(near))
    assert near.any() and [found[i].n_links for i in range(200)] == near.sum(axis=1).tolist()
    assert [found[i].component_id for i in range(200)] == groups.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 906)) and len(found) == 207


def test_vectors_of_extreme_lengths_keep_their_links(spark):
    rows = [(0, [1.0, 2.0]), (1, [1e-200, 2e-200]), (2, [1e200, 2e200]), (3, [2.0, -1.0]), (4, [5e-324, 0.0])]
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == {0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (0, 3), 4: (0, 4)}


def test_long_sketches_keep_near_pairs(spark):
    pick = np.random.default_rng(1)
    differ = {0.8: [], 0.5: []}
    for similarity, found in differ.items():
        for _ in range(200):
            pool = pick.integers(0, 2**64, 400, dtype=np.uint64)
            common = round(400 * similarity / (1 + similarity))
            one, other = (near_duplicates.long_sketch(x).view(np.uint64).reshape(-1, 2) for x in (pool[:200], np.concatenate([pool[:common], pool[200 : 400 - common]])))
            found.append(int(np.bitwise_count((one ^ other)[:, 0] | (one ^ other)[:, 1]).sum()))
    assert max(differ[0.8]) <= near_duplicates.LONG_DIFFERENT < min(differ[0.5])


def test_long_sketches_rule_out_most_pairs_somewhat_alike(spark):
    # Pairs of similarity 0.7, of random shingles made up for the test.
    pick, apart = np.random.default_rng(2), 0
    for _ in range(200):
        pool = pick.integers(0, 2**64, 235, dtype=np.uint64)
        one, other = (near_duplicates.long_sketch(x).view(np.uint64).reshape(-1, 2) for x in (pool[:200], pool[35:]))
        apart += int(np.bitwise_count((one ^ other)[:, 0] | (one ^ other)[:, 1]).sum()) > near_duplicates.LONG_DIFFERENT
    assert apart > 160


def test_languages_of_long_texts_are_learned(spark):
    # German only occurs in texts far longer than what a model takes of each.
    rows = [(i, prose(i, 80), "en", "s") for i in range(40)] + [(100 + i, "12 34\n" * 2_000 + prose(i, 12_000, "de"), "de", "s") for i in range(12)]
    docs = documents(spark, rows)
    models = language.fit_languages(docs)
    tests = documents(spark, [(1, prose(500, 60, "de"), None, "s"), (2, prose(501, 60), None, "s")])
    found = {r.doc_id: r.r for r in tests.select("doc_id", language.identified(models, "text", docs).alias("r")).collect()}
    assert found[1].lang == "de" and found[1].accepted and found[2].lang == "en" and found[2].accepted


def test_repeated_documents_are_those_of_the_mixture(spark):
    docs = documents(spark, [(i, prose(i, 50), "en", "abcd"[min(i % 17, 3)]) for i in range(600)] + ODD)
    count = lambda df: Counter((r.doc_id, r.source, r.text) for r in df.collect())
    assert count(mixing.repeated(docs, max_repeats=3.0)) == count(mixing.mixed(docs, max_repeats=3.0))
    assert mixing.repeated(docs).columns == docs.columns and mixing.repeated(docs.limit(0)).count() == 0


def test_documents_without_ids_are_mixed_in_random_order(spark):
    docs = spark.createDataFrame([(f"text {i}", "web" if i % 4 else "books") for i in range(400)], "text string, source string")
    found = mixing.mixed(docs, max_repeats=2.0)
    assert found.select("text").distinct().count() == 400
    numbers = [int(r.text.split()[1]) for r in found.where("source = 'web'").orderBy("place").collect()]
    assert numbers != sorted(numbers) and abs(sum(numbers[:150]) / 150 - 200) < 40
    assert found.where("source = 'books'").groupBy("text").count().where("count > 1").count() > 0
    assert sorted(r.text for r in mixing.repeated(docs, max_repeats=2.0).collect()) == sorted(r.text for r in found.collect())
