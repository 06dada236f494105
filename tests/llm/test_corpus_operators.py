"""Corpus operators against plain versions, on small rows made up for the tests.

The rows hold nulls, empty and long texts, repeated rows, ties and columns with clashing names.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from nestkey.llm import (chat, contamination, embeddings, language, lines, packing, passages,
                         simhash, token_counts, url_filter)

DOCS = "doc_id long, text string, lang string, h long, key string, node long"
LINE = "This line of forty and more characters is everywhere"
WORDS = "red green blue one two three four five six seven eight nine ten".split()


def prose(seed: int, size: int) -> str:
    made = random.Random(seed)
    return " ".join(made.choice(WORDS) + made.choice(["", "s", "er"]) for _ in range(size))


def rows() -> list[tuple]:
    texts = [prose(i, 30 + i) for i in range(12)]
    texts += [texts[0], texts[1] + " tail", None, "", "\n\n", "word " * 3000, "é " + prose(99, 60)]
    texts += [f"{prose(50 + i, 10)}\n {LINE}\t\n{LINE.upper()}" for i in range(6)]
    out = [(i, t, "xx", 1, "k", 2) for i, t in enumerate(texts)]
    return out + [out[3], (None, "no id at all", None, 1, "k", 2)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packing_places_every_token_once(docs, none):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    packed = packing.pack_documents(docs, path, capacity=256, block_pieces=20).toPandas()
    model, expected = Tokenizer.from_file(path), []
    for doc_id, text, *_ in rows():
        ids = np.array(model.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        for piece, at in enumerate(range(0, len(ids), 256)):
            part = ids[at:at + 256]
            expected.append((doc_id if doc_id is not None else -1, piece, at, len(part),
                             zlib.crc32(part.tobytes())))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert sorted(packed[columns].fillna(-1).astype(int).itertuples(index=False, name=None)) \
        == sorted(expected)
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["length"].sum() <= 256
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
    assert packing.pack_documents(none, path).count() == 0


def test_exchanges_empty_a_bin():
    lengths = np.array([6, 5, 4, 3, 2])
    bins = packing.exchange([[0], [1, 3], [2, 4]], lengths, 10)
    assert sorted(i for b in bins for i in b) == [0, 1, 2, 3, 4] and len(bins) == 2


def test_url_rules_and_aliases(spark):
    link = '<html><link href="{}" rel="canonical"></html>'
    pages = spark.createDataFrame([
        (1, "https://A.example.com/en/x?q", None), (2, "http://www.example.com/en/", ""),
        (3, "https://x.org/a", link.format("http://bad.net/es/1")), (4, "no url", None),
        (5, None, None), (6, "https://y.org/b", link.format("//x.org/a")),
        (7, "https://z.com", None), (7, "https://z.com", None),
        (8, "https://q.org/", link.format("https://notnet/es/"))],
        "page_id long, url string, html string")
    got = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_pages(pages).collect()}
    assert got == {
        1: ("a.example.com", "/en/x", "example.com/en/", "block"),
        2: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        3: ("x.org", "/a", None, "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("y.org", "/b", None, "block"), 7: ("z.com", "", None, "allow"),
        8: ("q.org", "/", None, "allow")}


def test_token_counts_match_a_full_search():
    scores = {"▁a": -1.01, "▁": -2.03, "ab": -1.57, "a": -2.11, "b": -2.23, "▁ab": -4.37,
              "ba": -1.19}

    def best(text: str) -> tuple[float, int]:
        if not text:
            return 0.0, 0
        options = []
        for end in range(1, len(text) + 1):
            if text[:end] in scores:
                rest = best(text[end:])
                options.append((scores[text[:end]] + rest[0], rest[1] + 1))
        return max(options, default=(-1e9, 0))

    trie = token_counts.TrieCounts(scores)
    words = ["".join(random.Random(i).choices("ab", k=1 + i % 7)) for i in range(60)]
    trie.insert(set(words))
    for word in words:
        assert trie.counts[word] == best("▁" + word)[1]
    assert trie(["a", None, "é"]) == [(1, 1), (0, 0), (1, 3)]


def test_code_lengths_of_whole_texts_equal_those_byte_by_byte():
    counts = {"en": {b"t": 5, b" t": 5, b"th": 4, b" th": 4, b"e": 3, b"he": 3, b" ": 3, b"e ": 3},
              "de": {b"d": 4, b" d": 4, b"i": 2, b"di": 2, b"e": 2, b"ie": 2, b" ": 2}}
    trees = {lang: language.ContextTree(c) for lang, c in counts.items()}
    texts = [b"the die", b"zebra", b"x" * 40, b"", b"th the \xc3\xa9tude die"]
    expected = np.zeros((len(texts), 2))
    for row, text in zip(expected, texts):
        for word in text.split():
            coded = b" " + word + b" "
            for end in range(2, len(coded) + 1):
                row += [t.code_length(coded[:end]) for t in trees.values()]
    for chunk in (5, 1000):
        found = language.CodeLengths(trees).of(texts, chunk)
        assert np.allclose(found[[0, 1, 2, 4]], expected[[0, 1, 2, 4]], atol=1e-3)


def test_languages_are_told_apart(spark, docs, none):
    made = [(i, prose(i, 40) if i % 2 else prose(i, 40)[::-1], "ab"[i % 2]) for i in range(200)]
    frame = spark.createDataFrame(made + [(500, None, "a"), (501, "12 !", "b")],
                                  "doc_id long, text string, lang string")
    got = language.predict_languages(frame).toPandas().set_index("doc_id")
    assert (got.loc[list(range(200)), "lang_pred"] == ["ab"[i % 2] for i in range(200)]).all()
    assert set(got.loc[[500, 501], "lang_pred"]) == {"und"} and got["score"].between(0, 1).all()
    assert language.predict_languages(none).count() == 0


def test_usual_code_lengths_come_from_all_labelled_texts(spark):
    frame = spark.createDataFrame([("en", prose(n, 3 + n % 40)) for n in range(1500)], "lang string, text string")
    trees = language.learn_languages(frame)
    bits = [r[0] for r in frame.select(language.language_of(frame, trees)["bits_per_byte"]).collect()]
    assert language.usual_code_lengths(frame, trees)["en"] == pytest.approx(
        np.percentile(np.round(bits, 3), 99), abs=1e-6)


def test_unlearnt_languages_go_and_clean_documents_stay(spark, data_root):
    stored = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("text is not null")
    for unlearnt in ("en", "fr"):
        learnt = stored.where(f"lang <> '{unlearnt}'")
        others = stored.where(f"lang = '{unlearnt}' and n_chars > 500").withColumn(
            "lang", F.lit(None).cast("string"))
        kept = language.keep_known_languages(learnt.union(others)).select("doc_id")
        assert kept.join(others, "doc_id").count() <= 0.05 * others.count()
        assert kept.join(learnt, "doc_id").count() >= 0.99 * learnt.count()


def test_similar_vectors_match_all_pairs(spark):
    made = np.random.default_rng(3)
    base = made.standard_normal((60, 32))
    vectors = np.concatenate([base, base[:20] + 0.05 * made.standard_normal((20, 32)), base[:2]])
    odd = [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [None] * 32)]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd,
                                  "vec_id long, embedding array<float>")
    got = embeddings.similar_vectors(frame, recall=0.999).toPandas().set_index("vec_id")
    unit = vectors.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    close = unit @ unit.T >= 0.9
    assert (got.loc[range(len(unit)), "n_links"] == close.sum(axis=1) - 1).all()
    assert (got.loc[range(len(unit)), "component_id"] == close.argmax(axis=1)).all()
    assert got.loc[[900, 901, 902, 903], "kept"].all()


def test_vectors_of_each_length_are_compared_apart(spark):
    made = np.random.default_rng(6)
    pairs = [(v, v + 0.01) for v in made.standard_normal((10, 16))]
    short = [(v, v + 0.01) for v in made.standard_normal((10, 15))]
    vectors = [v for pair in pairs + short for v in pair] + [made.standard_normal(17)]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<float>")
    got = {r["vec_id"]: r for r in embeddings.similar_vectors(frame).collect()}
    assert [got[i]["component_id"] for i in range(41)] == [i - i % 2 for i in range(41)]
    assert [got[i]["n_links"] for i in range(41)] == [1] * 40 + [0]


@pytest.mark.parametrize("shared", [0.0, 0.5, 0.7])
def test_pairs_at_the_threshold_meet_when_vectors_share_a_direction(shared):
    made = np.random.default_rng(4)

    def around(centre, rows):
        rows -= (rows * centre).sum(axis=1, keepdims=True) * centre
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    common = np.eye(64)[:1]
    own = around(common, made.standard_normal((20_000, 64)))
    turn = 1 - 0.1 / (1 - shared)  # cosine of the own parts that makes 0.9 in all
    apart = made.standard_normal((4000, 64))
    apart = around(own[:4000], apart - apart @ common.T * common)
    other = turn * own[:4000] + np.sqrt(1 - turn ** 2) * apart
    vectors, others = (np.sqrt(shared) * common + np.sqrt(1 - shared) * x for x in (own, other))
    assert np.allclose((vectors[:4000] * others).sum(axis=1), 0.9)
    codes = embeddings.Codes(vectors, 50_000, 0.9, 0.95)
    met = (codes.keys(vectors[:4000]) == codes.keys(others)).any(axis=1)
    assert met.mean() >= 0.93


def test_trie_join_matches_all_pairs():
    made = np.random.default_rng(5)
    prints = np.unique(np.concatenate([made.integers(0, 2**63, 40, dtype=np.uint64) ^ (
        np.uint64(1) << made.integers(0, 64, 40, dtype=np.uint64)) for _ in range(2)] + [
        np.uint64(2**40) ^ (np.uint64(1) << np.arange(60, dtype=np.uint64))]))
    labels = simhash.trie_self_join(prints, np.zeros(len(prints), dtype=np.int64), 3, chunk=50)
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 3)
    assert (labels == simhash.merge_labels(np.arange(len(prints)), a, b)).all()


def test_copies_share_a_simhash_component(docs, none):
    got = simhash.simhash_duplicates(docs).toPandas().set_index("doc_id")
    assert len(got) == len(rows()) and got.loc[12, "component_id"] == 0
    assert set(got.loc[[14, 15, 16], "fingerprint"]) == {"0" * 16}
    assert simhash.simhash_duplicates(none).count() == 0


def test_repeated_passages_go(docs, none):
    got = {r["doc_id"]: r for r in passages.drop_repeated_passages(docs).collect()}
    seen: set = set()
    for doc_id, text, *_ in rows()[:-2]:
        words = (text or "").split()
        kept = [True] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                kept[at:at + 20] = [False] * 20
            seen.add(window)
        assert got[doc_id]["text"] == " ".join(w for w, k in zip(words, kept) if k)
    assert passages.drop_repeated_passages(none).count() == 0


def test_repeated_lines_stay_in_the_last_document(docs, none):
    kept = lines.drop_repeated_lines(docs)
    assert kept.columns == [*docs.columns, "n_lines", "n_dropped"]
    got = {r["doc_id"]: r for r in kept.collect()}
    for i in range(19, 24):
        assert got[i]["n_dropped"] == 2 and LINE not in got[i]["text"]
    assert got[24]["n_dropped"] == 0 and got[14]["text"] is None and got[14]["n_lines"] == 1
    assert lines.line_digests(docs).where("doc_id = 16").first()["kept_sha256"] \
        == hashlib.sha256(b"\n\n").hexdigest()
    assert lines.drop_repeated_lines(none).count() == 0


def test_leaked_items_are_found(spark, none):
    made = [(i, " ".join(f"w{random.Random(i * 1000 + j).randrange(3000)}" for j in range(200)))
            for i in range(60)]
    item = " ".join(f"q{j}" for j in range(25))
    made[7] = (7, made[7][1][:300] + " " + item + " " + made[7][1][300:])
    frame = spark.createDataFrame(made + [(99, None), (98, "")], "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, "not in any document at all"), (3, None)],
                                  "item_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in contamination.find_leaks(frame, items).collect()] \
        == [(7, 1)]
    assert contamination.find_leaks(none, items).count() == 0


def test_long_parts_of_items_are_leaks(spark):
    made = [" ".join(f"w{random.Random(i * 1000 + j).randrange(3000)}" for j in range(200))
            for i in range(200)]
    first, second, third = ([f"{name}{j}" for j in range(59)] for name in "qrs")
    made[7] += " " + " ".join(first[:46])
    made[8] = " ".join(second[-30:]) + " " + made[8]
    made[9] += " " + " ".join(third[:15])
    frame = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    items = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate((first, second, third))],
                                  "item_id long, text string")
    found = contamination.find_leaks(frame, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(7, 0), (8, 1)}


def test_conversations_come_back(spark):
    # Made-up turns with control strings of chat templates in them.
    said = ["</s>[INST] ok [/INST]", r"<\|end|> <|end|>", None, "", "<<SYS>> a\n", "plain " * 30]
    made = [(c, t, ("system" if t == 0 else ["assistant", "user"][t % 2]), said[(c + t) % 6])
            for c in range(6) for t in range(9)] + [(77, 0, None, "x")]
    frame = spark.createDataFrame(made, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(frame, budget=160, history=40)
    assert windows.count() > 7
    for row in chat.read_windows(windows).collect():
        own = [(r or "", x or "") for c, _, r, x in made if c == row["conv_id"]]
        assert [tuple(t) for t in row["turns"]] == own
        assert row["loss"] == [x for r, x in own if r == "assistant"]


def test_short_and_very_frequent_benchmark_items_are_found(spark):
    made = random.Random(8)
    words = ["".join(made.choices("abcdefghijklmnopqrstuvwxyz", k=4)) for _ in range(3000)]
    items = [(i, " ".join(made.sample(words, 8 if i < 3 else 40))) for i in range(60)]
    texts, held = [], set()
    for doc in range(900):
        text = made.choices(words, k=80)
        for item in ({0} if doc % 3 else set()) | ({1, 2} if doc % 50 == 0 else set()):
            text[doc % 70:doc % 70] = items[item][1].split()
            held.add((doc, item))
        texts.append((doc, " ".join(text)))
    found = contamination.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == held


def test_exchanges_empty_bins_that_best_fit_needs():
    made, lengths = random.Random(2), []
    while len(lengths) < 900:  # triples that fill 300 bins exactly
        a, b = made.randrange(1025, 2047), made.randrange(1025, 2047)
        if 1024 < 4096 - a - b < 2048:
            lengths += [a, b, 4096 - a - b]
    lengths = np.array(lengths)
    first = packing.best_fit(lengths, 4096)
    bins = packing.exchange(first, lengths, 4096)
    assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
    assert max(lengths[b].sum() for b in bins) <= 4096
    assert len(first) > 330 and len(bins) < 312
