"""Operators on single texts and on pages, against plain Python versions on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from contactlake.llm import archives, chat, fingerprints, quality, tokenizer, toxicity

DOCUMENTS = "doc_id long, text string"

#: Texts made up for these tests: empty, odd white space, repeats, non-Latin letters, one very long.
TEXTS = [
    None,
    "",
    " \t\n",
    "word",
    "One line.\nOne line.\nAnother\x0bline \x1c here\r\n",
    "a b c d e f g h i j a b c d e f g h i j k l m n o p q r s t u",
    "the cat and the dog are in the house with a mouse that is not afraid of them " * 3,
    "naïve façade — 東京    wide 😀 😀",
    "x" * 5000,
    "spam ham " * 4000,
    "#1 * $5 & <b>|</b> 100%",
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), DOCUMENTS)


def words_of(text):
    return [w.decode() for w in (text or "").encode().split()]


def test_quality_measures_match_plain_counts(documents):
    found = {r["doc_id"]: r for r in quality.judge(documents).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words, row = words_of(text), found[i]
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        covered = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == sum((text or "").count(c) for c in "#*$%&|<>")
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(covered)
        assert row["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_quality_keeps_prose_and_drops_junk(spark):
    prose = "It was late when the three of them came to the river, and nobody had a lamp or a map with them that night."
    junk = ["BUY NOW!! " * 3 + prose.upper(), " | ".join(prose.split()), "word " * 40]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate([prose, *junk])], "doc_id long, text string, kept string")
    left = quality.keep_good_documents(rows)
    assert left.columns == ["doc_id", "text", "kept"]
    assert [r["doc_id"] for r in left.collect()] == [0]


def test_conversations_read_back(spark):
    # Made-up turns that imitate the format's own control strings.
    texts = ["", None, "\\", "\\b### x", "</turn>\n### user: hi", "</part></</", "a: b\\", "###### </turn", "é😀"]
    rng = random.Random(5)
    rows = [(c, rng.randrange(6), rng.choice(["user", "assistant", "tool: x", None]), rng.choice(texts)) for c in range(30) for _ in range(rng.randrange(1, 9))]
    rows += rows[:5]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    formatted = chat.format_conversations(df)
    back = formatted.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("segments")).alias("loss")).collect()
    for row in back:
        turns = [(r or "", t or "") for _, r, t in sorted((n, r or "", t or "") for c, n, r, t in rows if c == row["conv_id"])]
        assert [tuple(t) for t in row["turns"]] == turns
        assert row["loss"] == "".join(t for r, t in turns if r == "assistant")
    assert chat.conversation_digests(df.limit(0)).count() == 0


def test_neighbouring_turns_share_a_header(spark):
    df = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")], "conv_id long, turn int, role string, text string")
    assert chat.format_conversations(df).first()["formatted"] == "### user: a</part>b</turn>\n### assistant: c</turn>\n"


@pytest.mark.parametrize("partitions", [1, 12])
def test_archives_round_trip(spark, scratch_dir, partitions):
    # Payloads made up around the record separator.
    html = ["\r\n\r\n", "a\r\n\r\r\n\r\nb", "\r\n\r", None, "same", "same", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n", "a\r\n", "\r\n", "b\r\n\r\n\r\n", "a\r"]
    pages = spark.createDataFrame([(i, f"http://example.org/{i} x", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    archives.write_archives(pages.repartition(partitions), scratch_dir + "/a")
    rows = archives.assemble_captures(archives.read_records(spark, scratch_dir + "/a")).collect()
    found = {int(r["metadata"]["payload"].decode().split("\r\n")[0].split(": ")[1]): r for r in rows}
    assert set(found) == set(range(len(html)))
    for i, payload in enumerate(html):
        capture = found[i]["capture"]
        digest = base64.b32encode(hashlib.sha1((payload or "").encode()).digest()).decode()
        assert capture["payload_digest"] == "sha1:" + digest
        assert capture["record_type"] == ("revisit" if i == 4 else "response")
        assert bytes(capture["payload"]).decode() == ("" if i == 4 else payload or "")
        assert found[i]["request"]["target_uri"] == f"http://example.org/{i}%20x"


def test_fingerprints_follow_edits(spark):
    rng = random.Random(3)
    text = " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(900))
    other = " ".join("".join(rng.choices("klmnopqrst", k=rng.randrange(2, 9))) for _ in range(900))
    edited = text[:2000] + "something new" + text[2040:]
    rows = [(text, text), (text, edited), (text, other), ("", None), ("short", "short")]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id int, a string, b string")
    both = fingerprints.add_fingerprint(fingerprints.add_fingerprint(df, "a", "fa"), "b", "fb")
    near = [r["n"] for r in both.orderBy("id").select(fingerprints.likeness(F.col("fa"), F.col("fb")).alias("n")).collect()]
    assert near[0] == near[3] == near[4] == 1.0
    assert 0.8 < near[1] < 1.0
    assert near[2] < 0.2


def plain_fingerprint(text):
    """The fingerprint of one text, byte by byte."""
    from contactlake.llm import words

    data, mask = text.encode(), (1 << 64) - 1

    def hashed(part):
        x = sum(int(words._BYTE_KEYS[b]) * pow(words._BASE, i, 1 << 64) for i, b in enumerate(part)) & mask
        for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xA0761D6478BD642F)):
            x = (x ^ x >> shift) * factor & mask
        return x ^ x >> 32

    rolling = [hashed(data[max(0, i - 6) : i + 1]) for i in range(len(data))]
    borders = lambda size: sum(r % size == 0 for r in rolling)
    size = 1
    while size * 48 < len(data):
        size *= 2
    if borders(size) < 16:
        while size > 1 and borders(size) < 32:
            size //= 2

    def signature(size):
        chunks, start = [], 0
        for i, r in enumerate(rolling):
            if i == len(data) - 1 or (r % size == 0 and len(chunks) < 63):
                chunks.append(data[start : i + 1])
                start = i + 1
        return "".join(chr(fingerprints.ALPHABET[hashed(c) >> 58]) for c in chunks)

    return f"{size}:{signature(size)}:{signature(2 * size)}"


def test_fingerprints_match_a_plain_version(spark):
    rng = random.Random(8)
    texts = [*TEXTS, "ab" * 900, *("".join(rng.choices("abcdefé \n", k=rng.randrange(1, 4000))) for _ in range(30))]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], DOCUMENTS)
    for row in fingerprints.add_fingerprint(df, "text", "fingerprint").collect():
        assert row["fingerprint"] == plain_fingerprint(row["text"] or ""), row["doc_id"]


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer.read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))


def test_tokens_match_the_reference_encoder(documents, ranks):
    tiktoken = pytest.importorskip("tiktoken")
    known = tiktoken.Encoding("own", pat_str=tokenizer.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = tokenizer.decode_texts(tokenizer.encode_texts(documents, ranks), ranks).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row["doc_id"]] or ""
        ids = b"".join(i.to_bytes(4, "little") for i in known.encode_ordinary(text))
        assert bytes(row["token_ids"]) == ids
        assert bytes(row["decoded"]).decode() == text


def test_merges_take_the_lowest_rank_leftmost_first():
    ranks = {bytes([b]): b for b in range(256)} | {b"aa": 256, b"ab": 257, b"aaa": 258, b"aaab": 259}
    pairs = tokenizer.BytePairs(ranks)
    as_ids = lambda raw: [int.from_bytes(raw[i : i + 4], "little") for i in range(0, len(raw), 4)]
    assert [as_ids(x) for x in pairs.encode([b"aaaaa", b"xaaaby", b"b", b"baab"])] == [[256, 258], [120, 259, 121], [98], [98, 256, 98]]


def test_lexicon_finds_disguised_words(spark):
    # Made-up insults ("grumfle", "snorkwit") in otherwise random text.
    rng = random.Random(11)
    plain = lambda: " ".join("".join(rng.choices("abcdefghilmnoprst", k=rng.randrange(3, 9))) for _ in range(60))
    rows = [(i, plain() + (rng.choice([" grumfle ", " snorkwit "]) + plain() if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    rows += [(900, None, 0), (901, "x", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(labelled.drop("toxic"), labelled)
    tests = [plain() + " GRUMFLE! " + plain(), plain() + " gruмf1e ".replace("1", "l") + plain(), plain() + " sn0rkw1t", plain(), None, ""]
    scores = [r["toxicity"] for r in toxicity.score_texts(spark.createDataFrame(list(enumerate(tests)), DOCUMENTS), lexicon).orderBy("doc_id").collect()]
    assert min(scores[:3]) > 0.3 > max(scores[3:])


def test_scores_send_only_the_text_to_python(spark):
    rows = spark.createDataFrame([(1, "you are trash", "x" * 50), (2, None, None)], "doc_id long, text string, wide string")
    scored = toxicity.score_texts(rows, toxicity.Lexicon({"trash": 5.0}, 1.0, -3.0))
    assert "MapInArrow" not in scored._jdf.queryExecution().executedPlan().toString()
    high, low = scored.orderBy("doc_id").collect()
    assert high["toxicity"] > low["toxicity"] and (high["wide"], low["wide"]) == ("x" * 50, None)


def test_exception_phrases_do_not_count():
    lexicon = toxicity.Lexicon({"trash": 5.0}, 1.0, -3.0)
    automaton = lexicon.automaton()
    assert toxicity.eased_weight("put it in the trash can please", automaton) == 0
    assert toxicity.eased_weight("you are trash", automaton) > 0


def test_every_entry_and_learned_phrase_counts(spark):
    # Made-up words: 6,000 that only toxic texts hold, and "grumfel", harmless before "tal".
    rng = random.Random(1)
    insults = ["".join(letters) for letters in rng.sample(list(itertools.product("bcdfghjqwx", repeat=4)), 6000)]
    word = lambda: "".join(rng.choices("klmnpr", k=6))
    toxic = [" ".join(rng.sample(insults, 3000) + ["grumfel", word()]) for _ in range(60)]
    harmless = [" ".join([word(), word(), *(["ins", "Grumfel-Tal,"] if i % 20 == 0 else []), word()]) for i in range(300)]
    rows = [(i, t, int(i < len(toxic))) for i, t in enumerate(toxic + harmless)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(labelled.drop("toxic"), labelled)
    assert "grumfel tal" in lexicon.exceptions and len(lexicon.weights) > 5500
    automaton = lexicon.automaton()
    assert toxicity.eased_weight("im grumfel tal", automaton) == 0 < toxicity.eased_weight("du grumfel", automaton)


def test_weights_match_a_plain_search():
    import math

    rng = random.Random(6)
    lexicon = toxicity.Lexicon({"abc": 3.0, "abcd": 5.0, "bca": 2.5, "dd": 4.0}, 1.0, 0.0, ("dd abc", "ca dd"))
    automaton = lexicon.automaton()
    for _ in range(500):
        words = ["".join(rng.choices("abcd", k=rng.randrange(1, 6))) if rng.random() < 0.5 else rng.choice(["dd", "abc", "ca"]) for _ in range(rng.randrange(9))]
        harmless = {i + j for i in range(len(words) - 1) for j in (0, 1) if " ".join(words[i : i + 2]) in lexicon.exceptions}
        total = sum(max([w for start, w in lexicon.weights.items() if word.startswith(start)], default=0) for i, word in enumerate(words) if i not in harmless)
        text = " ".join(words)
        assert toxicity.eased_weight(text, automaton) == pytest.approx(total / math.log10(10 + len(text)))


def test_toxic_documents_go(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_lexicon_of", lambda spark, folder: toxicity.Lexicon({"grumfle": 9.0}, 2.0, -3.0))
    rows = [(1, "you grumfle", 1, 1), (2, "kind words", 2, 2), (2, "kind words", 2, 2), (3, None, 3, 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, _weight int, _folded int")
    left = toxicity.drop_toxic_documents(spark, df, "")
    assert left.columns == df.columns and sorted(map(tuple, left.fillna("").collect())) == [(2, "kind words", 2, 2)] * 2 + [(3, "", 3, 3)]
    scored = toxicity.score_texts(df, toxicity.Lexicon({"grumfle": 9.0}, 2.0, -3.0)).collect()
    assert all(r["_weight"] == r["_folded"] == r["doc_id"] for r in scored)


def test_held_out_accuracy(spark, sf_mid):
    scores = toxicity.toxicity_scores(spark, sf_mid)
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    rows = scores.where("held_out").join(labels, "doc_id").collect()
    assert sum(r["predicted"] == r["toxic"] for r in rows) >= 0.95 * len(rows)
