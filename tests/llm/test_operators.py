"""The corpus operators against brute-force versions over small invented texts."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from footfall.llm import (chat, decontaminate, exact_dedup, jobs, language_id, language_model, licenses,
                          near_dedup, packing, repeats, shards, tokens)

SCHEMA = "doc_id long, text string, lang string, key string, bytes string, n long, node string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def prose(seed: int, n: int, syllables: str = "ba ke li mo nu ra se ti vo zu") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(syllables.split(), k=draw.randint(1, 4))) for _ in range(n))


def make_texts() -> list:
    base, long = prose(1, 300), prose(2, 3000)
    words = base.split()
    near = [" ".join(words[:k] + ["changed"] + words[k + 1:]) for k in (10, 90, 200)]
    return [base, base, base.upper(), " " + base.replace(" ", "\n"), *near, long, long + " tail", None, "", " \t\n",
            "a", "a b c", "A  b\tc", "x" * 1500, "x" * 400, "é" * 300, prose(3, 40) + " " + base[:700] + " " + prose(4, 40),
            prose(5, 12), prose(5, 12) + " more", "Don't stop... it's \x1c 12.5% naïve, ΣΑΣ! a\x00b", prose(6, 5000)]


@pytest.fixture(scope="module")
def texts() -> dict:
    return dict(enumerate(make_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Every text once, with other columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "xx", "k", "b", 1, "n") for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def rows(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def check_removed(data: dict, got: dict) -> None:
    seen = Counter(b[k:k + 200] for b in data.values() for k in range(len(b) - 199))
    for i, b in data.items():
        gone = np.zeros(len(b) + 1, dtype=bool)
        for k in range(len(b) - 199):
            if seen[b[k:k + 200]] > 1:
                gone[k:k + 200] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        assert (got[i]["n_bytes"], got[i]["n_removed"]) == (len(b), int(gone.sum()))
        assert got[i]["n_spans"] == int((gone[:-1] & ~np.append(False, gone[:-2])[:len(b)]).sum())
        assert got[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_repeated_strings(docs, nothing, texts):
    check_removed({i: (t or "").encode() for i, t in texts.items()}, rows(repeats.remove_repeats(docs)))
    assert repeats.remove_repeats(nothing).count() == 0


@pytest.mark.parametrize("together", [1, 3, 20])
def test_crowded_passages_with_all_kinds_of_ends(spark, monkeypatch, together):
    monkeypatch.setattr(repeats, "TOGETHER", together)
    draw, common = random.Random(together), prose(7, 120)
    made = {}
    for i in range(60):
        a = draw.choice([0, 3, 40, draw.randint(0, 300)])
        made[i] = draw.choice(["", "x", prose(i, 20)]) + common[a:a + draw.choice([199, 200, 201, 230, 300, 600])] \
            + draw.choice(["", "y", prose(i + 99, 20)])
    got = rows(repeats.remove_repeats(spark.createDataFrame(list(made.items()), "doc_id long, text string")))
    check_removed({i: t.encode() for i, t in made.items()}, got)


def test_suffix_array_orders_suffixes():
    text = np.append(np.random.default_rng(0).integers(1, 4, 3000), 0).astype(np.uint8)
    raw = text.tobytes()
    assert repeats.suffix_array(text).tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])


def test_windows_meet_across_arrays(spark, monkeypatch):
    monkeypatch.setattr(repeats, "TOGETHER", 2)
    common = prose(7, 60)
    made = [prose(i, 30) + common + prose(i + 50, 30) for i in range(12)]
    got = repeats.remove_repeats(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")).collect()
    assert all(r["n_removed"] >= len(common) and r["n_spans"] == 1 for r in got)


def test_language_model_counts_and_learns(docs, nothing, texts):
    training = docs.where("doc_id % 3 > 0")
    tokens = {i: WORDS.findall((t or "").translate(LOWER)) + [""] for i, t in texts.items()}
    counts = Counter(w for i, t in tokens.items() if i % 3 for w in t)
    n, types = sum(counts.values()), len(counts)
    got = rows(language_model.score_texts(docs, training))
    for i, t in tokens.items():
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(t), sum(w in counts for w in t), n)
        assert got[i]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + types + 1)) for w in t))
        assert got[i]["score"] < 0
    assert language_model.score_texts(nothing, nothing).count() == 0


def test_class_probabilities_learn_the_context():
    # Classes alternate, so the last class foretells the next one.
    kind = np.tile([3, 5], 4000)
    rows_ = language_model.features(np.arange(len(kind), dtype=np.uint64), kind, np.arange(len(kind)))
    weights = np.zeros((language_model.BUCKETS, language_model.CLASSES), dtype=np.float32)
    for _ in range(20):
        language_model.learn(weights, rows_, kind)
    chosen = language_model.class_probabilities(weights, rows_)[np.arange(len(kind)), kind]
    assert np.median(chosen) > 0.8


def test_language_model_tells_words_of_a_class_apart_by_context(spark):
    # Made-up phrases; "cold" and "gold" end alike, so they are of one class, and equally frequent.
    schema = "doc_id long, text string"
    training = spark.createDataFrame([(i, "very cold" if i % 2 else "pure gold") for i in range(20_000)], schema)
    asked = ["very cold", "very gold", "pure gold", "pure cold"]
    got = rows(language_model.score_texts(spark.createDataFrame(list(enumerate(asked)), schema), training))
    assert got[0]["base_score"] == pytest.approx(got[1]["base_score"])
    assert got[0]["score"] > got[1]["score"] + 0.5 and got[2]["score"] > got[3]["score"] + 0.5


def test_training_order_round_trip(docs, nothing, texts, tmp_path):
    for n in (1, 2, 5, 100, 4097):
        assert sorted(shards.permute(np.arange(n), n, 3)) == list(range(n))
    ordered = shards.training_order(docs, BPE, length=64, per_shard=50)
    found = ordered.collect()
    assert sorted(r["slot"] for r in found) == list(range(len(found)))
    written = shards.write_shards(ordered, str(tmp_path / "out"))
    assert sum(r["n_sequences"] for r in written.collect()) == len(found)
    read = shards.read_sequences(str(tmp_path / "out"), 37, 10_000, length=64, per_shard=50)
    want = [r["tokens"] for r in sorted(found, key=lambda r: r["slot"])][37:]
    assert [r.tobytes() for r in read] == [bytes(t) for t in want]
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(BPE)
    total = sum(len(whole.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts.values())
    assert sum(r["n_tokens"] for r in found) == total
    assert shards.training_order(nothing, BPE).count() == 0


def test_training_shards_are_written(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    written = jobs.training_shards(spark, str(tmp_path)).collect()
    folder = written[0]["path"].rsplit("/", 1)[0]
    read = shards.read_sequences(folder, 0, 10_000)
    assert len(read) == sum(r["n_sequences"] for r in written) > 0
    assert (read == shards.END_ID).sum() >= docs.count()


def test_training_shards_move_packed_tokens(spark, tmp_path, monkeypatch):
    data = spark.createDataFrame([(i, prose(i, 9000)) for i in range(4)], "doc_id long, text string")
    data.write.parquet(f"{tmp_path}/documents.parquet")
    moved, write = [], shards.write_shards
    monkeypatch.setattr(shards, "write_shards", lambda ordered, folder: moved.append(ordered) or write(ordered, folder))
    written = jobs.training_shards(spark, str(tmp_path)).collect()
    sizes = [len(value) for row in moved[0].collect() for value in row if isinstance(value, (bytes, bytearray))]
    assert 0 < sum(sizes) < 0.8 * sum(r["n_bytes"] for r in written)
    plain = shards.training_order(data, BPE)
    shards.write_shards(plain, str(tmp_path / "plain"))
    packed = shards.training_order(data, BPE, packed=True)
    shards.write_shards(packed, str(tmp_path / "packed"))
    read = [shards.read_sequences(str(tmp_path / name), 0, 1000).tobytes() for name in ("plain", "packed")]
    assert read[0] == read[1] == b"".join(bytes(r["tokens"]) for r in plain.orderBy("slot").collect())


def test_partitions_hold_ranges_of_shards(docs):
    ordered = shards.training_order(docs, BPE, length=64, per_shard=10)
    parts = [[r["slot"] for r in p] for p in ordered.rdd.glom().collect() if p]
    assert len(parts) > 1 and sum(parts, []) == list(range(sum(map(len, parts))))
    assert all(p[0] % 10 == 0 for p in parts)


def test_long_words_sum_all_segmentations():
    model = language_id.LanguageModel({("l", "▁a"): 2, ("l", "b"): 3, ("m", "a"): 1, ("m", "ab"): 5, ("m", "▁a"): 1}, ["a", "b", "▁a", "ab"])
    draw = random.Random(4)
    for length in (5, 30, 31, 200, 9000):
        word = "a" + "".join(draw.choices("abc", k=length))
        marked, table = "▁" + word, dict(zip(["a", "b", "▁a", "ab"], model.table[np.searchsorted(
            model.keys[:-1], [language_id._hash(language_id._codes([p], len(p)))[0, -1] for p in ["a", "b", "▁a", "ab"]])]))
        # Two running logarithmic sums are enough for pieces of up to two letters.
        before, last = np.full(2, -np.inf), np.zeros(2)
        for i, letter in enumerate(marked):
            one = last + np.log(table.get(letter, np.full(2, model.unknown)))
            two = before + np.log(table[marked[i - 1:i + 1]]) if i and marked[i - 1:i + 1] in table else np.full(2, -np.inf)
            before, last = last, np.logaddexp(one, two)
        np.testing.assert_allclose(model.word_scores([word])[0], last, rtol=1e-9)


def test_languages_held_out(spark, nothing):
    # Two invented languages with their own syllables.
    kinds = {"aa": "ba ke li mo nu", "bb": "sch ung eit ich ver"}
    made = [(i, prose(i, 40, kinds[lang]), lang) for i in range(60) for lang in kinds]
    made = [(k, t, lang) for k, (_, t, lang) in enumerate(made)] + [(900, None, "aa"), (901, "", None), (902, "12 % !", "bb")]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    held_out = language_id.held_out(docs["doc_id"], 5)
    model = language_id.fit(docs.where(~held_out), PIECES)
    got = rows(language_id.identify(docs, model))
    assert all(got[i]["lang_pred"] == lang for i, _, lang in made if i < 900)
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (900, 901, 902))
    assert language_id.fit(nothing, PIECES) is None
    assert {r["lang_pred"] for r in language_id.identify(docs, None).collect()} == {"und"}


def test_all_segmentations_are_summed():
    model = language_id.LanguageModel({("l", "▁a"): 2, ("l", "b"): 3, ("l", "▁ab"): 5}, ["b", "▁a", "▁ab"], smoothing=0)
    assert math.exp(model.word_scores(["ab"])[0, 0]) == pytest.approx(0.2 * 0.3 + 0.5)


def test_long_pieces_count():
    piece = "▁" + "abcdefghijklmno"
    model = language_id.LanguageModel({("l", piece): 1, ("l", "b"): 1}, ["b", piece], smoothing=0)
    assert math.exp(model.word_scores([piece[1:]])[0, 0]) == pytest.approx(0.5)


def test_chat_keeps_maximal_conversations(spark):
    # Invented turns: conversation 1 is a prefix of 2, 3 repeats 2, 4 only starts alike.
    said = {1: "ab", 2: "abc", 3: "abc", 4: "ax", 5: "b", None: "z"}
    made = [(c, k, "user" if k % 2 == 0 else None, t) for c, ts in said.items() for k, t in enumerate(ts)]
    turns = spark.createDataFrame(made + made[:1] + [(6, 0, None, None)], "conv_id long, turn int, role string, text string")
    got = {r["conv_id"]: r for r in chat.format_conversations(turns).collect()}
    assert set(got) == {2, 4, 5, 6, None}
    assert (got[2]["n_copies"], got[2]["n_turns"]) == (2, 3)
    assert got[4]["text"] == "<|im_start|>user\na<|im_end|>\n<|im_start|>\nx<|im_end|>\n"
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_license_rules_resolve_overlaps(spark):
    made = {1: "Under the GNU General Public License, version 3 or later.", 2: "CC-BY 4.0", 3: "cc by nc 4.0; MIT License",
            4: None, 5: "The apache LICENSE", 6: "permit license summit", 7: "gnu general public license gnu general public license"}
    got = rows(licenses.scan_licenses(spark.createDataFrame(list(made.items()), "doc_id long, text string")))
    assert (got[1]["base_labels"], got[1]["labels"], got[1]["first_word"]) == ("gpl", "gpl,gpl-3.0", 2)
    assert (got[2]["n_words"], got[2]["labels"]) == (4, "cc-by")
    assert (got[3]["base_labels"], got[3]["labels"]) == ("cc-by,mit", "cc-by,cc-by-nc,mit")
    assert (got[4]["n_words"], got[4]["labels"], got[4]["first_word"], got[4]["score"]) == (0, "", None, 0.0)
    assert got[5]["labels"] == "apache" and got[6]["labels"] == ""
    assert (got[7]["n_base"], got[7]["first_word"], got[7]["last_word"]) == (2, 0, 4)
    assert licenses.resolve([(5, 0, 9, "a"), (2, 3, 9, "b"), (7, 4, 6, "c")]) == [(5, 0, 9, "a"), (2, 3, 9, "b")]
    assert len(licenses.RULES.strip().splitlines()) >= 190


def test_contained_items(spark, docs, texts):
    item = texts[0].split()
    items = [(1, " ".join(item[20:60])), (2, " ".join(item[20:55]) + " " + prose(9, 4)), (3, prose(10, 40)), (4, "a b c"),
             (5, None), (6, " ".join(item[20:40]) + " " + prose(11, 20)), (1, " ".join(item[20:60]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def shingles(t, n):
        w = re.findall(r"[^\W_]+", (t or "").lower())
        return {tuple(w[k:k + n]) for k in range(len(w) - n + 1)}
    # An item of fewer than five words is one shingle of its own length.
    size = {q: min(5, len((q or "").split())) for _, q in items}
    want = {(d, i) for d, t in texts.items() for i, q in items if q
            and len(shingles(t, size[q]) & shingles(q, size[q])) >= 0.8 * len(shingles(q, size[q]))}
    got = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_contained(docs, benchmark).collect()}
    assert got == want and {i for _, i in want} == {1, 2, 4}


def test_exact_duplicates(docs, nothing, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append(i)
    got = rows(exact_dedup.exact_duplicates(docs, hash_all=True))
    for squeezed, members in groups.items():
        keep = min(members, key=lambda i: (-len(texts[i] or ""), i))
        for i in members:
            assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (keep, len(members), i == keep)
            assert got[i]["text_sha256"] == hashlib.sha256(squeezed.encode()).hexdigest()
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_near_duplicates(docs, nothing, texts):
    sets = {}
    for i, t in texts.items():
        w = WORDS.findall((t or "").translate(LOWER))
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
    got = rows(near_dedup.near_duplicates(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), label[i]) for i in sets}
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_similar_sets_always_meet():
    """Sets just above the threshold, small ones included, share a join key and enough lowest hashes."""
    draw = np.random.default_rng(11)
    unsure = 0
    for percent in (60, 80, 85, 95):
        lower, blocks = near_dedup.bands(percent, 4096)
        for size in [*range(1, 60), 200, 900] * 12:
            common = size
            while 100 * (common - 1) >= percent * (size + int(draw.integers(0, 2))):
                common -= 1
            only = max(0, common * 100 // percent - common)
            left = int(draw.integers(0, only + 1))
            values = draw.integers(0, 2**64, common + only, dtype=np.uint64)
            a, b = np.sort(values[:common + left]), np.sort(np.concatenate([values[:common], values[common + left:]]))
            assert 100 * common >= percent * (common + only)
            keys = [near_dedup.join_keys(x, percent, lower, blocks) for x in (a, b)]
            assert len(np.intersect1d(*keys)), (percent, size)
            listed, needed = near_dedup.lowest_hashes(np.array([len(a), len(b)]), percent)
            assert len(np.intersect1d(a[:listed[0]], b[:listed[1]])) >= needed.max()
            unsure += len(np.intersect1d(*keys)) == 1
    assert unsure


def test_near_duplicates_of_short_texts(spark):
    """Many short texts that differ in a word or two: no link is lost at either threshold."""
    draw, made = random.Random(5), []
    for _ in range(60):
        words = prose(draw.random(), draw.randint(5, 45)).split()
        made += [words, words[:-1], words + ["more"], words[1:], ["so"] + words + ["on"]]
    texts = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(made)], "doc_id long, text string").repartition(3)
    for k, percent in ((4, 85), (5, 80)):
        sets = [{tuple(w[j:j + k]) for j in range(max(1, len(w) - k + 1))} for w in made]
        label = list(range(len(sets)))
        links = [(a, b) for a in range(len(sets)) for b in range(a)
                 if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        for _ in range(5):
            for a, b in links:
                label[a] = label[b] = min(label[a], label[b])
        got = rows(near_dedup.near_duplicates(texts, k, percent))
        assert [got[i]["component_id"] for i in range(len(sets))] == label


def test_word_tokens_equal_those_of_whole_texts():
    from tokenizers import Tokenizer
    whole, words = Tokenizer.from_file(BPE), tokens.WordTokenizer(BPE)
    draw = random.Random(9)
    parts = ["GELDİ", "TARİHİ", "ﬁn", "Straße", "İ", "a", "ΣΑΣ", "don't", "x1", "№5", ".", ",", "...", "!", " ", "  ", "\n", "\xa0", "\u0301", "é", "日本"]
    texts = ["GELDİ.", "TARİHİ,"] + ["".join(draw.choices(parts, k=8)) for _ in range(1500)]
    texts += ["".join(chr(draw.choice([draw.randint(32, 127), draw.randint(160, 0x2FFF)])) for _ in range(12)) for _ in range(1500)]
    for text, got in zip(texts, words.encode(texts)):
        assert np.frombuffer(got, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_word_tokens_beside_marks_and_special_tokens():
    from tokenizers import Tokenizer
    whole, words = Tokenizer.from_file(BPE), tokens.WordTokenizer(BPE)
    draw = random.Random(10)
    # Made-up mixtures of what may not be lower-cased or cut before it is encoded.
    parts = ["J\u030c", "T\u0308", "A\u0301", "\u0338", "<|endoftext|>", "<|ENDOFTEXT|>", "|", "<", ">", "=", "'", "'S", "'re", "É",
             "ß", "×", "÷", "»", "İ", "Word", "x", "7", ".", ",", " ", "\x1c", "\x85", "\xa0"]
    texts = [None, "", *("".join(draw.choices(parts, k=draw.randint(1, 8))) for _ in range(3000))]
    for text, got in zip(texts, words.encode(texts), strict=True):
        assert np.frombuffer(got, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_words_are_encoded_once_whatever_their_case_and_punctuation():
    words = tokens.WordTokenizer(BPE)
    words.encode(["stone wall", 'Stone, "WALL"... (stone) wall-stone; Stone! café', "Café, stone7 <stone>"])
    for word in ("stone", "wall", "caf"):
        assert sum(word in str(known).lower() for known in words.known) == 1


def test_packing_places_every_token(docs, nothing, texts):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(BPE)
    want = {}
    for i, t in texts.items():
        ids = np.array(whole.encode(t or "", add_special_tokens=False).ids + [1], "<u4")
        want.update({(i, p): (a, len(ids[a:a + 512]), zlib.crc32(ids[a:a + 512].tobytes()))
                     for p, a in enumerate(range(0, len(ids), 512))})
    found = packing.pack(docs, BPE, capacity=512).collect()
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in found} == want
    sequences = defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 512
    assert packing.pack(nothing, BPE).count() == 0


def test_packing_plan_wastes_little():
    counts = np.bincount(np.minimum(np.random.default_rng(1).lognormal(6.5, 1.0, 20_000).astype(int) + 1, 4096), minlength=4097)
    plan = packing.plan_packing(counts)
    used = np.zeros(4097, dtype=np.int64)
    for pattern, repeats_ in plan:
        assert sum(pattern) <= 4096
        np.add.at(used, list(pattern), repeats_)
    assert (used == counts).all()
    assert sum(r for _, r in plan) <= 1.002 * (counts * np.arange(4097)).sum() / 4096 + 1
