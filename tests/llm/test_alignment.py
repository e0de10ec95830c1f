"""Token alignment against whole texts encoded at once and pairs counted one by one."""

import os
import random
from collections import Counter
from hashlib import sha256

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from footfall.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, a long, exact string, n_a string"


def random_texts(n: int) -> list[str]:
    """Made-up texts that mix words, white space of all kinds, symbols and other scripts."""
    draw = random.Random(5)
    parts = ["the", "Don't", " ", "  ", "\n", "\r\n", "\t", "\xa0", "\x1c", "\x85", "…", "é", "ß", "İ", "日本語", "🙂", "x" * 40, ".",
             ";\r", "<s>", "</s>", "<|endoftext|>", "12345", "\x00", "naïve", " a", "'s", "　", " "]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 30))) for _ in range(n)]
    return [*texts, None, "", " ", "  ", "▁a b", "a▁", "word " * 3000, "a b", "a b"]


def expected(texts: list[str | None]) -> list[tuple]:
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    letters = alignment.byte_level_letters()
    found, counts = [], Counter()
    for text in texts:
        groups, links = [], []
        if text:
            left = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
            right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                      else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
            joined = [b"".join(t for _, t in side) for side in (left, right)]
            if joined == [(" " + text).encode()] * 2:
                i = j = end_a = end_b = 0
                group = [], []
                while i < len(left) or j < len(right):
                    if end_a <= end_b:
                        group[0].append(left[i][0])
                        end_a, i = end_a + len(left[i][1]), i + 1
                    else:
                        group[1].append(right[j][0])
                        end_b, j = end_b + len(right[j][1]), j + 1
                    if end_a == end_b:
                        groups.append("|".join(",".join(map(str, side)) for side in group))
                        links.append((group[0][-1], group[1][-1]))
                        group = [], []
                counts.update(links)
            else:
                left = right = []
        else:
            left = right = []
        found.append((len(left), len(right), groups, links))
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return [(i, na, nb, len(g), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
             sha256(";".join(g).encode()).hexdigest() if g else "") for i, (na, nb, g, links) in enumerate(found)]


def test_alignment(spark):
    texts = random_texts(600)
    docs = spark.createDataFrame([(i, t, 1, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found, links = alignment.align_texts(docs, *FILES)
    got = sorted(tuple(r) for r in alignment.score_links(found, links, *FILES).collect())
    assert got == expected(texts)


def test_no_rows(spark):
    found, links = alignment.align_texts(spark.createDataFrame([], SCHEMA), *FILES)
    assert alignment.score_links(found, links, *FILES).collect() == []


def test_counting_holds_few_rows_and_no_chunks():
    batch = pa.RecordBatch.from_pydict({"exact": [[i] for i in range(2500)]})
    cut = list(alignment.pieces([batch, batch.slice(0, 0)], 1000))
    assert [p.num_rows for p in cut] == [1000, 1000, 500]
    assert pa.Table.from_batches(cut).equals(pa.Table.from_batches([batch]))
    both = alignment.aligner(*FILES)
    list(both.align(["some words"]))
    assert both.known and alignment.exact_partners(*FILES) is both.same and not both.known
