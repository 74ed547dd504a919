"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts, addresses and numbers in this file are made up for the tests.
"""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlake.llm import bpe, minhash, mixing, neighbours, personal_data, rules, shards, simhash, toxicity
from reviewlake.llm.queries import vocabulary_path

ODD = [None, "", " \n\t ", "one", "<|endoftext|> a  b\n\n c", "x" * 3000, "né 日本 \U0001f600 it's 12", "a b c d e f\n" * 4, "a b c d e f\n" * 4]


def prose(rng, n, words="the of and river stone lamp green walk seven cloud paper north".split()):
    return " ".join(rng.choice(words) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n))


def test_bpe_equals_the_tokenizers_library_and_decodes_back(documents):
    texts = ODD + [prose(random.Random(i), 40) for i in range(5)]
    encoded = bpe.encode_texts(documents(texts).withColumn("token_ids", F.lit(1)), vocabulary_path())
    rows = {r["doc_id"]: r for r in bpe.decode_ids(encoded, vocabulary_path()).collect()}
    library = Tokenizer.from_file(vocabulary_path())
    for i, text in enumerate(texts):
        assert np.frombuffer(rows[i]["token_ids"], "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert rows[i]["decoded_text"] == (text or "")


def test_bpe_cuts_are_certain():
    with open(vocabulary_path(), encoding="utf-8") as file:
        vocabulary = bpe.Vocabulary(file.read())
    word = "zqéxjüwords".encode()
    assert len(vocabulary.fragments(word)) > 1 and b"".join(vocabulary.fragments(word)) == word
    assert vocabulary.encode_fragment(word) == [i for f in vocabulary.fragments(word) for i in vocabulary.encode_fragment(f)]


def test_bpe_merges_long_words_in_near_linear_time_like_short_ones():
    with open(vocabulary_path(), encoding="utf-8") as file:
        codec = bpe.Codec(bpe.Vocabulary(file.read()))
    library, rng = Tokenizer.from_file(vocabulary_path()), random.Random(3)
    for letters, length in (("a", 100_001), ("ab", 100_000), ("etaoinshrdlu", 1_000_000), ("é日a", 50_000)):
        word = "".join(rng.choices(letters, k=length))
        assert np.frombuffer(codec.encode(word), "<u4").tolist() == library.encode(word, add_special_tokens=False).ids
    assert all(len(key) <= bpe.LONGEST_KEY for key in codec.words)


def test_bpe_memory_is_bounded_in_bytes(monkeypatch):
    monkeypatch.setattr(bpe, "MEMORY", 5_000)
    packed = bpe._Packed(str.encode)
    assert all(packed[str(i)] == str(i).encode() for i in range(1_000))
    assert 0 < len(packed) < 50 and packed.held <= 5_000


def statistics(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    covered = {i + k for i in range(len(w) - 4) if grams[tuple(w[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_rules_learn_to_reject_junk(spark, documents):
    rng = random.Random(1)
    good = [prose(rng, rng.randint(20, 60)) for _ in range(90)]
    junk = [" ".join(w + "%%%" for w in prose(rng, 30).split()) for _ in range(45)]
    docs = documents(good + junk + ODD)
    labels = spark.createDataFrame([(i, int(i < 90)) for i in range(0, 135)] + [(None, 1), (3, None)], "doc_id long, quality int")
    judged = {r["doc_id"]: r for r in rules.judge(docs, labels).collect()}
    for i, text in enumerate(good + junk + ODD):
        r = judged[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == statistics(text)
    assert all(judged[i]["kept"] for i in range(90)) and not any(judged[i]["kept"] for i in range(90, 135))
    kept = rules.keep_good(docs.withColumn("stats", F.lit("own")), labels)
    assert kept.columns[-1] == "stats" and {r["doc_id"] for r in kept.collect()} == {i for i, r in judged.items() if r["kept"]}
    assert rules.judge(docs.limit(0), labels).count() == 0


def test_near_pairs_equal_brute_force():
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 2**64, 260, dtype=np.uint64)
    prints[130:] = prints[:130] ^ (np.uint64(1) << rng.integers(0, 64, 130).astype(np.uint64)) ^ np.uint64(0b101)
    prints, groups = prints[rng.permutation(260)], np.sort(rng.integers(0, 3, 260))
    got = {(i, j) for a, b in simhash.near_pairs(prints, groups) for i, j in zip(a.tolist(), b.tolist())}
    assert got == {(i, j) for i in range(260) for j in range(i + 1, 260) if groups[i] == groups[j] and int(prints[i] ^ prints[j]).bit_count() <= 4}


def test_near_copies_are_grouped_and_reduced_to_one(documents):
    rng = random.Random(2)
    long = prose(rng, 400)
    texts = ODD + [long, long + " end", long.upper(), *(prose(rng, 50) for _ in range(20))]

    def fingerprint(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        h = [xxhash.xxh64_intdigest(" ".join(w[i:i + 4]).encode(), 42) for i in range(max(1, len(w) - 3))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = list(map(fingerprint, texts))
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    docs = documents(texts)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_copies(docs).collect()}
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
    assert {r["doc_id"] for r in simhash.keep_one_of_each(docs.union(docs)).collect()} == set(group)
    assert simhash.near_copies(docs.limit(0)).count() == 0


def test_different_texts_stay_where_ids_are_null_or_repeated(documents):
    rng = random.Random(12)
    texts = [prose(rng, 80) for _ in range(6)]
    ids = [None, None, None, 7, 7, 8]
    docs = documents([(i, t, "web") for i, t in zip(ids, texts)] + [(None, texts[3], "web"), (9, texts[0], "web")])
    kept = [(r["doc_id"], r["text"]) for r in simhash.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([(9, texts[0]), *zip(ids[1:], texts[1:])], key=str)


@pytest.mark.parametrize("count", [0, 1, 2, 17, 100])
def test_permutation_reaches_every_place_once(spark, count):
    places = [r[0] for r in spark.range(count).select(shards.permuted(F.col("id"), count, 9)).collect()]
    assert sorted(places) == list(range(count))


def test_shards_are_even_and_slots_gapless(documents):
    rows = shards.assign_shards(documents([(i % 7 if i % 5 else None, "t", "s") for i in range(50)]), ["doc_id"], 8).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(rows) == 50 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_toxicity_reaches_unseen_misspellings():
    rng = random.Random(4)
    texts = [prose(rng, 30) + (f" you dreadful{rng.choice(['ly', 'ness', 'est'])} " if i % 2 else "") + prose(rng, 30) for i in range(200)]
    model = toxicity.train(texts, [i % 2 for i in range(200)])
    bad, fine, empty = model.scores(iter([prose(rng, 30) + " dreadfulll " + prose(rng, 20), prose(rng, 60), None]))
    assert bad > 0.5 > fine and 0 <= empty <= 1


def test_fingerprints_estimate_shared_shingles(documents):
    rng = random.Random(6)
    words = [f"w{rng.randint(0, 10**6)}" for _ in range(900)]
    texts = [" ".join(words[:600]), " ".join(words[200:800]), *ODD]
    rows = {r["doc_id"]: r for r in minhash.fingerprint_edits(documents(texts)).collect()}
    assert abs(rows[0]["near_next"] - 396 / 796) < 0.12
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        assert rows[i]["edited_text"] == text[: len(text) - len(text) // 4] + following[: len(text) // 4]
    assert rows[len(texts) - 1]["fingerprint"] == rows[len(texts) - 2]["fingerprint"]


def test_mix_comes_near_its_targets(documents):
    rng = random.Random(7)
    docs = documents([(i, prose(rng, rng.randint(1, 40)), rng.choice(["a", "b", "c", None])) for i in range(400)])
    plan = mixing.plan_mix(docs).collect()
    for source in ("a", "b", "c", None):
        own = [r for r in plan if r["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 40 and max(r["copies"] for r in own) <= 2
    targets = {r["source"]: (r["target"], r["source_size"]) for r in plan}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * sum(s for _, s in targets.values()))
    assert mixing.mixed(docs.withColumn("copies", F.lit(9))).count() == sum(r["copies"] for r in plan)


def test_neighbours_tell_noise_from_prose():
    rng = random.Random(8)
    texts = [prose(rng, 40) if i % 2 else " ".join(w + "$$" for w in prose(rng, 40).split()) for i in range(80)]
    scores = neighbours.fit(texts, [i % 2 for i in range(80)]).scores([prose(rng, 40), "river$$ stone$$ lamp$$ green$$", None])
    assert scores[0] > 0.9 and scores[1] < 0.5 and 0 <= scores[2] <= 1


def test_certain_spans_equal_the_plain_patterns():
    rng = random.Random(9)
    parts = ["@", "a", "b.c", ".", "1", "22", "333", "4111 1111", "+", " ", "-", "(", "5555", "é"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 25)))
        found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
        found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(d := re.sub(r"\D", "", m[0])) <= 19 and personal_data.passes_luhn(d)]
        found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub(r"\D", "", m[0])) <= 15]
        assert personal_data.strict_spans(text)[0] == found


def test_personal_data_is_redacted(documents):
    texts = ["mail jo@mail.example.com now", 'the token = "9c8b45435718dcc700c184a7" here', "host 10.1.2.3, card 4111 1111 1111 1111.", "nothing at all", None]
    rows = [r["text"] for r in personal_data.redact(personal_data.find_spans(documents(texts))).orderBy("doc_id").collect()]
    assert rows[0] == "mail [EMAIL] now" and rows[2] == "host [IP], card [CARD]." and rows[3:] == texts[3:]


def test_redaction_leaves_nothing_of_overlapping_spans():
    # A made-up phone number whose digits also read as an IP address.
    text = "call +1.2.3.4 555 1234 or 7"
    certain, _ = personal_data.strict_spans(text)
    assert {s[0] for s in certain} == {"ip", "phone"}
    assert personal_data.redact_text(text, certain) == "call [PHONE] or 7"


def test_address_parts_may_have_thousands_of_zeros():
    text = "0" * 5000 + "1.2.3.4"
    assert personal_data.strict_spans(text)[0] == [("ip", 0, len(text))]


def test_long_keys_are_found_whole():
    # A made-up key.
    key = "a1b2c3d4e5" * 100
    text = f"token={key} end"
    assert personal_data.candidates(text, *personal_data.strict_spans(text)) == [("secret", 6, 6 + len(key))]


def test_spelled_out_addresses_are_found_in_capitals():
    # A made-up address.
    text = "JO (AT) MAIL.COM"
    assert personal_data.candidates(text, [], []) == [("email", 0, len(text))]


def test_candidates_overlap_neither_certain_spans_nor_each_other():
    rng = random.Random(4)
    # Made-up pieces of numbers, keys and addresses.
    parts = ["555-123-4567", " ", "token=abcdef123456789", "4111 1111 1111 1112", "jo(at)mail.com", "+1 555 123 4567", "jo@mail.com", "x"]
    for _ in range(500):
        text = "".join(rng.choice(parts) for _ in range(8))
        certain, failed = personal_data.strict_spans(text)
        added = personal_data.candidates(text, certain, failed)
        for i, (_, a, b) in enumerate(added):
            assert all(b <= c or d <= a for _, c, d in certain + added[:i])
