"""Document operators against brute force on small made-up rows, odd ones included."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from pairsmith.llm import cotraining, decontamination, interleaving, jobs, line_frequency, packing, simhash, toxicity
from pairsmith.llm.lexicon import Lexicon, Term

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, row string, fingerprint string"
PICK = random.Random(7)
VOCABULARY = ["".join(PICK.choices("abcdefghilmnoprstu", k=PICK.randint(2, 8))) for _ in range(400)]


def prose(words: int) -> str:
    """Made-up text in lines of 12 words."""
    found = PICK.choices(VOCABULARY, k=words)
    return "\n".join(" ".join(found[i : i + 12]).capitalize() + "." for i in range(0, words, 12))


def documents(spark, texts: list, **columns):
    """A documents table with every other column null or clashing with names that operators use."""
    rows = [(columns.get("ids", range(len(texts)))[i], t, "en", columns.get("sources", ["a"] * len(texts))[i], None, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


LONG = prose(400)
ODD = [None, "", " \n\t ", "one", "Two words", LONG, LONG, LONG.upper(), LONG + " more", "é" * 3000, "no spaces" * 5000, "a\x0bb\x1cc\u2003d", prose(30)]


def hashed(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    texts = ODD + [LONG.replace(w, "x") for w in VOCABULARY[:25]] + [prose(60) for _ in range(20)]
    groups = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints, root = [hashed(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    assert [groups[i]["fingerprint"] % (1 << 64) for i in range(len(texts))] == prints
    assert [groups[i]["component_id"] for i in range(len(texts))] == root
    kept = simhash.drop_near_duplicates(documents(spark, texts))
    assert kept.columns == SCHEMA.replace(" string", "").replace(" bigint", "").split(", ")
    assert {r["doc_id"] for r in kept.collect()} == set(root)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4, 5])
def test_close_fingerprints_share_an_anchor(distance):
    picks = np.random.default_rng(distance)
    a = picks.integers(-(1 << 63), 1 << 63, 300)
    flips = np.array([sum(1 << int(b) for b in picks.choice(63, distance, replace=False)) for _ in a], np.int64)
    found = [simhash.anchors(prints, 1 + distance // 2) for prints in (a, a ^ flips)]
    for i in range(len(a)):
        assert set(found[0][0][found[0][1] == i]) & set(found[1][0][found[1][1] == i])


def test_crowded_anchors_lose_no_link(spark):
    # four different words give two shingles, so most bits are 0 and many texts meet at few anchors
    short = {simhash.fingerprint(" ".join(PICK.sample(VOCABULARY, 4)).encode(), 3) for _ in range(8000)}
    prints = np.array(sorted(short | {p ^ 5 << PICK.randrange(60) for p in list(short)[:200]}), np.int64)
    table = spark.createDataFrame([(int(p),) for p in prints], "fingerprint bigint")
    assert max(Counter(simhash.anchors(prints, 2)[0].tolist()).values()) > 40
    links = simhash.near_pairs(table, 3, crowd=40).collect()
    group = {int(p): {int(p)} for p in prints}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for member in group[b]:
                group[member] = group[a]
    near = [(p, q) for p in prints for q in prints[simhash._differing(prints, p) <= 3] if p != q]
    assert len(near) >= 400 and all(group[int(p)] is group[int(q)] for p, q in near)
    linked = {int(p) for pair in near for p in pair}
    assert all(len(group[int(p)]) == 1 for p in prints if int(p) not in linked)


def test_line_rules_equal_plain_counts(spark):
    footer = "Subscribe to our weekly letter for more of this"
    texts = ODD + [f"{prose(96)}\n{footer}\n{footer}" for _ in range(6)] + [f"Note {i}\n {footer.upper()} " for i in range(3)] + [footer] * 9
    rows = line_frequency.line_rules(documents(spark, texts, sources=[None] * len(texts)), max_documents=8).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(i, i + 5)}
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert counts == (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"])
        assert row["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    prosaic, short = rows[len(ODD) : len(ODD) + 6], rows[len(ODD) + 6 : len(ODD) + 9]
    assert all(r["kept"] and r["n_removed_words"] == 18 and footer not in r["text"] for r in prosaic)
    assert all(not r["kept"] and not r["base_failed"] and re.fullmatch(r"Note \d", r["text"]) for r in short)


@pytest.mark.parametrize("size", [300, 6000])
def test_common_lines_are_the_same_at_every_size(spark, size):
    long, menu, saying = " ".join(VOCABULARY[:30]), "Home News Contact", "That is all."
    texts = [f"{' '.join(PICK.choices(VOCABULARY, k=15))} {i}" for i in range(size)]
    for line, holders in ((long, 12), (menu, size // 20), (saying, size // 200)):
        texts[:holders] = [f"{text}\n{line}" for text in texts[:holders]]
    found = line_frequency.line_rules(documents(spark, texts)).collect()
    assert [sum(line in r["text"] for r in found) for line in (long, menu, saying)] == [0, 0, size // 200]


def test_shards_are_even_and_keep_the_mixture(spark):
    sources = ["big"] * 300 + ["small"] * 60 + [None] * 40
    placed = interleaving.interleave(documents(spark, ["t"] * 400, sources=sources, ids=[None, 1, 1, *range(3, 400)]), "source", "doc_id", 7).collect()
    for source, share in (("big", 300 / 7), ("small", 60 / 7), (None, 40 / 7)):
        counts = Counter(r["shard"] for r in placed if r["source"] == source)
        assert len(counts) == 7 and all(abs(n - share) <= 2 for n in counts.values())
    sizes = Counter(r["shard"] for r in placed)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(placed) == 400
    assert {(r["shard"], r["slot"]) for r in placed} == {(shard, slot) for shard, n in sizes.items() for slot in range(n)}


def test_packed_pieces_give_back_every_token(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, "It's <|endoftext|> ΣΑΣ, e\u0301t\u00e9... 12:30 l'Été ÉTÉ, ok.", *(prose(PICK.randint(1, 300)) for _ in range(60))]
    pieces = packing.pack(packing.token_pieces(documents(spark, texts), path, window=256), window=256).collect()
    model, sequences = Tokenizer.from_file(path), {}
    for number, text in enumerate(texts):
        mine = sorted((p for p in pieces if p["doc_id"] == number), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in mine), "<u4").tolist()
        assert ids == [*model.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p["start"] for p in mine] == np.cumsum([0, *(p["length"] for p in mine)])[:-1].tolist()
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    used = sum(p["length"] for p in pieces) / 256
    assert len(sequences) <= 1.1 * used + 1


def test_plan_uses_up_the_histogram():
    histogram = np.random.default_rng(3).integers(0, 50, 65)
    histogram[0] = 0
    plan = packing.plan_sequences(histogram.copy())
    used = np.zeros_like(histogram)
    for parts, times in plan:
        assert sum(size * n for size, n in parts.items()) <= 64 and times > 0
        for size, n in parts.items():
            used[size] += n * times
    assert (used == histogram).all()


def items(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(ITEMS)] + [(90, None), (91, ""), (None, "...")], "item_id bigint, text string")


ITEMS = [prose(12 + 3 * i).replace("\n", " ") + f" The answer is {VOCABULARY[i]} {VOCABULARY[i + 1]} number {i}." for i in range(20)] + ["Hi"]


def test_leaks_are_found_and_nothing_else(spark):
    question = ITEMS[3][: ITEMS[3].rindex("The answer")]
    texts = [*ODD, *(prose(300) + f" {t.upper()} " + prose(300) for t in ITEMS[:20]), prose(90) + question + prose(90), ITEMS[5] + " x " + ITEMS[6]]
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(documents(spark, texts), items(spark)).collect()}
    assert found == {(len(ODD) + i, i) for i in range(20)} | {(len(texts) - 1, 5), (len(texts) - 1, 6)}
    clean = decontamination.drop_leaks(documents(spark, texts), items(spark))
    assert {r["doc_id"] for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in found}


def test_items_with_one_changed_word_are_found():
    passage = prose(40).replace("\n", " ")
    texts = [f"{passage} Yes.", f"{passage} So it is. No.", f"Why so? {passage}", *ITEMS[:20]]
    index = decontamination.build_index([(i, *decontamination.split_item(t)) for i, t in enumerate(texts)])
    for i, text in enumerate(texts):
        words = text.split()
        for at in (0, 1, 2, -3, -2, -1):
            changed = [*words]
            changed[at] = "other"
            assert i in decontamination.leaks_in(index, " ".join(changed), 0.5, 0.5), (text, at)


def test_block_max_wand_equals_full_scoring():
    texts = [" ".join(PICK.choices(VOCABULARY[:9], k=30)) for _ in range(300)]
    index = decontamination.build_index([(i, t, "") for i, t in enumerate(texts)])
    for _ in range(40):
        runs = set(PICK.sample(range(len(index.runs)), 60))
        scores = Counter()
        for n in runs:
            for item, score in zip(index.postings[n].items, index.postings[n].scores):
                scores[item] += score
        want = {item: score for item, score in scores.items() if score >= 0.2}
        assert dict(decontamination.retrieve(index, runs, 0.2)) == pytest.approx(want)


def labels(spark, marks: list, name: str):
    return spark.createDataFrame([(i, m) for i, m in enumerate(marks)] + [(None, 1), (0, None)], f"doc_id bigint, {name} int")


def test_toxicity_learns_terms_and_their_context(spark):
    # Made-up insults stand in for the toxic words.
    texts = [prose(60) + (f" you {PICK.choice(['grobnik', 'skurzel', 'flimwit'])} {prose(5)}" if i % 4 == 0 else "") for i in range(240)]
    model = toxicity.train(documents(spark, texts), labels(spark, [int(i % 4 == 0) for i in range(240)], "toxic"))
    cases = [prose(60) + " you grobnik", prose(60) + " you grobmik", prose(60) + ' he said "grobnik" in a quote', prose(60), None, ""]
    scores = [r["s"] for r in documents(spark, cases).orderBy("doc_id").select(model.score("text").alias("s")).collect()]
    assert scores[0] > 0.7 and scores[1] > 0.5 and scores[2] < scores[1] and max(scores[3:]) < 0.2
    empty = toxicity.train(documents(spark, texts), labels(spark, [], "toxic"))
    assert len({r["s"] for r in documents(spark, cases).select(empty.score("text").alias("s")).collect()}) == 1


def test_only_marks_around_a_mention_quote_it():
    # A made-up insult stands in for a toxic word.
    lexicon, filler = Lexicon([Term("grobnik", 3.0, False, 0)]), "la " * 20
    for before, after, quoted in (
        ('"', '"', True), (f'"{filler}', f' {filler}la"', True), ("« ", " ».", True), ('("', '")', True), ('"la\n', '"', True),
        (f'a 5" pipe {filler}', f' {filler} "la"', False), (f'a 5" pipe {filler}', f' {filler} a 6" pipe', False),
        ('"la" ', ' "la"', False), (f'"{filler}\n{filler}', f' {filler}\n{filler}la"', False),
    ):
        plain = [re.sub("[\"«»]", "", part) for part in (before, after)]
        found, full = (toxicity.features(f"{a}grobnik{b}", lexicon)[1] for a, b in ((before, after), plain))
        assert found == pytest.approx(full * (toxicity.QUOTED if quoted else 1)), (before, after)


def test_cotraining_finds_junk(spark):
    texts = [prose(80) if i % 3 else " | ".join(PICK.choices(VOCABULARY[:20], k=80)) for i in range(300)]
    docs = documents(spark, [*texts, None, ""])
    model = cotraining.train(docs, labels(spark, [int(i % 3 > 0) for i in range(150)], "quality"), jobs.METADATA)
    found = {r["doc_id"]: r["q"] for r in docs.select("doc_id", model.quality("text").alias("q")).collect()}
    assert all((found[i] >= 0.5) == (i % 3 > 0) for i in range(300)) and all(0 <= found[i] <= 1 for i in (300, 301))
    unlabelled = cotraining.train(docs, labels(spark, [], "quality").filter("doc_id < 0"), jobs.METADATA)
    assert {r["q"] for r in docs.select(unlabelled.quality("text").alias("q")).collect()} == {0.5}


def test_cotraining_runs_one_python_step_per_task(spark, monkeypatch):
    docs, plans, store, fetch = documents(spark, [prose(20)] * 40), [], cotraining.materialize, type(spark.range(1)).toArrow

    def seen(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(cotraining, "materialize", lambda df, path: store(seen(df), path))
    monkeypatch.setattr(type(docs), "toArrow", lambda df: fetch(seen(df)))
    cotraining.train(docs, labels(spark, [0, 1] * 10, "quality"), jobs.METADATA, rounds=2)
    assert [plan.count("ArrowEvalPython") for plan in plans] == [1, 0, 1, 1]


def test_empty_tables_give_no_rows(spark):
    none = documents(spark, ["x"]).filter("doc_id < 0")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for found in (
        simhash.near_duplicates(none), simhash.drop_near_duplicates(none), line_frequency.line_rules(none),
        interleaving.interleave(none, "source", "doc_id", 3), packing.pack(packing.token_pieces(none, path)),
        decontamination.find_leaks(none, items(spark)), decontamination.drop_leaks(none, items(spark)),
        none.select(toxicity.train(none, labels(spark, [1], "toxic")).score("text")),
        none.select(cotraining.train(none, labels(spark, [1], "quality"), jobs.METADATA).quality("text")),
    ):
        assert found.count() == 0
    assert decontamination.find_leaks(documents(spark, ODD), items(spark).filter("item_id < 0")).count() == 0


def test_items_are_found_however_many_words_the_index_holds():
    rare = [f"w{i}" for i in range(2_200_000)]
    items_of = [" ".join(rare[i : i + 20]) for i in range(0, len(rare), 20)]
    index = decontamination.build_index([(i, t, "") for i, t in enumerate(items_of)])
    for i in (0, 1, 50_000, len(items_of) - 2, len(items_of) - 1):
        assert set(decontamination.leaks_in(index, "before " + items_of[i] + " after", 0.5, 0.5)) == {i}


def test_blocks_are_skipped_without_losing_an_item(monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK", 4)
    pick = random.Random(5)
    texts = [" ".join(pick.choices("abcd", k=pick.randint(3, 14))) for _ in range(400)]
    index = decontamination.build_index([(i, t, "") for i, t in enumerate(texts)])
    for _ in range(40):
        runs = set(pick.sample(range(len(index.runs)), 6))
        want = Counter()
        for run in runs:
            want.update(dict(zip(index.postings[run].items, index.postings[run].scores)))
        for threshold in (0.1, 0.3, 0.6):
            high = {i: s for i, s in want.items() if s >= threshold}
            assert dict(decontamination.retrieve(index, runs, threshold)) == pytest.approx(high)
