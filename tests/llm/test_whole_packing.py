"""Whole-document packing against its laws and the tokenizer itself, on small made-up texts and lengths."""

import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from pairsmith.llm import jobs, packing, whole_packing

PICK = random.Random(11)
LENGTHS = {
    "many": [PICK.choice([PICK.randint(1, 100), PICK.randint(1, 99), 64]) for _ in range(5000)],
    "over half": [PICK.randint(51, 100) for _ in range(300)],
    "one length": [34] * 1000,
    "few": [99, 1, 100, 3],
    "none": [],
}


def best_fit(lengths: list[int], window: int) -> int:
    """Sequences that best-fit decreasing needs, piece by piece."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=rooms.__getitem__)] -= length
        else:
            rooms.append(window - length)
    return len(rooms)


@pytest.mark.parametrize("name", LENGTHS)
def test_plan_places_every_piece_and_wastes_little(name):
    lengths = LENGTHS[name]
    rows = whole_packing.plan(np.bincount(lengths, minlength=101).astype(np.int64))
    sequences, numbers = defaultdict(list), defaultdict(list)
    for length, first, until, sequence, offset in rows:
        numbers[length] += range(first, until)
        for i in range(until - first):
            sequences[sequence + i].append((offset, length))
    assert {length: sorted(n) for length, n in numbers.items()} == {length: list(range(n)) for length, n in Counter(lengths).items()}
    for parts in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(parts))]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 100
    assert len(sequences) <= best_fit(lengths, 100) * 1.005


def test_sequences_hold_whole_documents(spark, tmp_path):
    texts = [None, "", "A", "one, two " * 1500, *(" ".join(PICK.choices(["Fog", "rain,", "x1"], k=n)) for n in range(0, 900, 7)), "same"]
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)] + [(7, "same", "x", 1)]
    spark.createDataFrame(rows, "doc_id bigint, text string, length string, offset int").write.parquet(f"{tmp_path}/documents.parquet")
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found, sequences = jobs.whole_sequences(spark, str(tmp_path)).collect(), defaultdict(list)
    want = Counter()
    for doc_id, text, *_ in rows:
        ids = model.encode(text or "", add_special_tokens=False).ids + [0]
        for start in range(0, len(ids), 2048):
            cut = np.array(ids[start : start + 2048], "<u4")
            want[doc_id, start // 2048, start, len(cut), crc32(cut.tobytes())] += 1
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in found) == want
    for row in found:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for parts in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(parts))]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 2048
    assert len(sequences) == -(-sum(r["length"] for r in found) // 2048)


def test_ids_equal_the_tokenizers_for_any_letters_and_marks():
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    letters = "TWYJHIiKtwyjhAaÅéßẞΣσςİıǅŁ中あKΩİ가\U0001d400, .;'1"
    marks = "̧̱̈̊̌̇́ͅ‍"
    texts = ["".join(PICK.choice(letters) + PICK.choice(["", "", " ", "\n", *marks]) for _ in range(60)) for _ in range(1500)]
    found = packing._encode([packing._words(text) for text in texts], model, {})
    for text, ids in zip(texts, found):
        assert ids == packing._pack_ids(model.encode(text, add_special_tokens=False).ids), ascii(text)
