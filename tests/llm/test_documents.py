"""Document operators against brute-force versions, on small made-up texts with odd rows."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from tripflow.llm import bpe, disclosure, jaccard, mixing, repetition, sentences, tables, weak_labels

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, source string, n_words string, size string"
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "ré", "su") for b in ("n", "ta", "ß", "ru.", "ve", "TO", "pi", "de")]


def made_up_texts() -> list[str | None]:
    draw = random.Random(7)

    def text(words: int) -> str:
        return " ".join(draw.choices(VOCABULARY, k=words))

    base = [text(n) for n in (120, 60, 300, 40, 25)]
    out: list[str | None] = [None, "", " \n\t", "one", "one", "two words", "a b c d e f"]
    for original in base:
        out.append(original)
        for changes in (0, 1, 1, 2, 4, 8):
            words = original.split()
            for _ in range(changes):
                words[draw.randrange(len(words))] = draw.choice(VOCABULARY)
            out.append("  ".join(words))
    return [*out, "x " * 400, "same line here\n" * 9, text(20_000), text(90) + " " + base[0]]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, [None, "b", "a", "c"][i % 4], "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def shingles(text, size=5):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def test_components_match_all_pairs(documents, texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.jaccard_components(documents).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("frequent", [0, 2, 64])
def test_similar_sets_share_an_index_entry(frequent):
    import numpy as np

    draw = np.random.default_rng(frequent)
    for _ in range(300):
        size = int(draw.integers(1, 400))
        tokens = draw.integers(1, 1 << 62, size + size // 4 + 1).astype(np.uint64)
        counts = draw.integers(2, 200, len(tokens))
        both = int(np.ceil(0.8 * size))
        a, b = np.arange(size), np.r_[np.arange(both), np.arange(size, len(tokens))]
        while 100 * both < 80 * (size + len(b) - both):
            b = b[:-1]
        entries = [set(jaccard.index_entries(len(x), tokens[x], counts[x], 80, frequent)) for x in (a, b)]
        assert entries[0] & entries[1]


def test_repetition_counts(documents, texts):
    for row in repetition.repetition_rules(documents).collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert [row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)]
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row.kept and row.base_failed)


def test_mix_meets_targets(documents, texts):
    rows = mixing.mix_sources(documents, block_words=16).collect()
    assert len(rows) == len(texts)
    taken, target = Counter(), {}
    for row in rows:
        assert row["size"] == len(WORD.findall(texts[row.doc_id] or "")) and 0 <= row.taken <= 2 * row["size"]
        taken[row.source_size] += row.taken
        target[row.source_size] = row.target
    # Weights 5, 2, 1, 5 in code point order (a, b, c, null), capped at twice the size and shared again.
    sizes = {s: sum(len(WORD.findall(t or "")) for i, t in enumerate(texts) if i % 4 == k) for k, s in ((2, "a"), (1, "b"), (3, "c"), (0, None))}
    weights, wanted, left = dict(zip(sizes, (5, 2, 1, 5))), {}, 1.5 * sum(sizes.values())
    while len(wanted) < 4:
        open_ = [s for s in sizes if s not in wanted]
        level = left / sum(weights[s] for s in open_)
        full = [s for s in open_ if level * weights[s] >= 2 * sizes[s]]
        for s in full or open_:
            wanted[s] = 2 * sizes[s] if full else level * weights[s]
            left -= wanted[s] if full else 0
    assert target == pytest.approx({sizes[s]: t for s, t in wanted.items()})
    assert all(abs(taken[s] - t) <= 48 for s, t in target.items())


def test_shards_draw_their_sources(spark):
    # Sources of 400, 300 and 2 blocks of 10 words; the last is so small that most shards have none of it.
    targets = spark.createDataFrame([("a", 4000, 1, 6000.0), ("b", 3000, 2, 1500.0), ("c", 15, 3, 30.0), ("d", 0, 4, 0.0)],
                                    "source string, source_size long, source_no int, target double")
    rows = [tuple(r) for r in mixing.drawn_slots(targets, block_words=10, shard_slots=50).collect()]
    assert Counter(source for _, source, _ in rows) == {1: 600, 2: 150, 3: 4}
    uses = Counter((source, block) for _, source, block in rows)
    # Whole passes take every block once, and the last pass takes a part of them once.
    assert {n for (s, _), n in uses.items() if s == 1} == {1, 2} and {b for s, b in uses if s == 1} == set(range(400))
    assert {n for (s, _), n in uses.items() if s == 2} == {1} and {b for s, b in uses if s == 2} < set(range(300))
    assert uses[3, 0] == uses[3, 1] == 2
    shards = Counter(shard for shard, source, _ in rows if source == 1)
    assert len({shards[s] for s in range(10)}) > 1 and all(25 <= shards[s] <= 50 for s in range(10))
    assert sorted(rows) == sorted(tuple(r) for r in mixing.drawn_slots(targets.repartition(3), block_words=10, shard_slots=50).collect())
    assert mixing.drawn_slots(targets.limit(0)).collect() == []


def test_mixed_texts_hold_the_taken_words(documents):
    taken = {r.doc_id: r.taken for r in mixing.mix_sources(documents, block_words=16).collect()}
    mixed = mixing.mixed_documents(documents, block_words=16)
    assert mixed.columns == documents.columns
    words = Counter()
    for row in mixed.collect():
        words[row.doc_id] += len(WORD.findall(row.text))
    assert {k: v for k, v in taken.items() if v} == dict(words)


def test_encoding_equals_the_tokenizers_library(documents, texts):
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for row in bpe.encode_documents(documents).collect():
        ids = reference.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.n_tokens == len(ids)
        assert row.decoded_sha256 == hashlib.sha256(reference.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_short_and_long_pieces_merge_alike(texts, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made-up pieces with repeated pairs, on both sides of the border.
    pieces = [*filter(None, texts), *["a" * n for n in (1, 2, 47, 48, 49)], "nanana" * 9, "é" * 24]
    found = []
    for short in (bpe.SHORT, 0, 10_000):
        monkeypatch.setattr(bpe, "SHORT", short)
        encoder = bpe.Encoder(path)
        found.append([encoder.encode(piece) for piece in pieces])
    assert found[0] == found[1] == found[2]


def test_personal_data_spans(spark):
    # Made-up addresses and numbers.
    rows = [(1, "é a.b@mail.example.com, 10.0.0.256 and 10.0.0.25"), (2, None), (3, "card 4111 1111 1111 1111 or +1 (555) 123-4567"), (4, "1" * 50_000)]
    found = {r.doc_id: r for r in disclosure.find_disclosures(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].spans == "email:2:22,ip:39:48"
    assert found[2].spans == "" and found[2].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[3].spans == "card:5:24,phone:28:45"
    assert found[4].spans == ""


def test_revealing_terms_are_masked(spark):
    # Made up: one nickname stands only beside one address; all other words are everywhere.
    common = ["letters", "about", "weather", "seldom", "arrive", "early", "because", "everyone", "writes"]
    draw = random.Random(1)
    rows = [(i, " ".join(draw.sample(common, 6)) + (" Zorblax owner@mail.example.com thanks " if i < 6 else " thanks ") + " ".join(draw.sample(common, 6)))
            for i in range(200)]
    texts = [r.text for r in disclosure.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()]
    assert all("[EMAIL]" in t and "Zorblax" not in t and "thanks" in t for t in texts[:6])
    assert texts[6:] == [t for _, t in rows[6:]]


def test_terms_beside_a_single_mention_are_masked(spark):
    # Made up: the address and the name beside it are in one text only.
    rows = [(i, "letters about the weather seldom arrive early") for i in range(200)]
    rows[7] = (7, "letters about Zorblax at owner@mail.example.com seldom arrive early")
    texts = {r.doc_id: r.text for r in disclosure.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert texts.pop(7) == "letters about [TERM] at [EMAIL] seldom arrive early"
    assert set(texts.values()) == {rows[0][1]}


def test_revealing_terms_are_masked_wherever_they_stand(spark):
    # Made up: the name also stands far from the address, in another text, and as the first and last word.
    rows = [(i, "letters about the weather seldom arrive early") for i in range(400)]
    rows[3] = (3, f"Zorblax owner@mail.example.com wrote {'the weather ' * 20}then ZORBLAX, left")
    rows[4] = (4, "letters about zorblax seldom arrive; zorblaxes and a.zorblax do")
    rows[5] = (5, "early letters other@mail.example.com about Quimbel")
    texts = {r.doc_id: r.text for r in disclosure.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert texts[3].startswith("[TERM] [EMAIL] ") and texts[3].endswith(" then [TERM], left")
    assert texts[4] == "letters about [TERM] seldom arrive; zorblaxes and a.zorblax do"
    assert texts[5] == "early letters [EMAIL] about [TERM]"
    assert len(texts) == 400 and texts[6] == rows[6][1]


def test_repeated_passages_go_once(spark):
    passage = "This passage has quite a few words in it. It has a second sentence as well. And then it has a third one."
    rows = [(5, f"Own start of five. {passage} Own end."), (2, f"Two begins.\n{passage}"), (7, passage.upper()), (8, None), (9, ""), (None, passage)]
    found = {r.doc_id: r for r in sentences.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[2].text == rows[1][1] and found[2].n_removed == 0
    assert found[5].text == "Own start of five. Own end." and found[5].n_removed == 3
    assert found[7].text == "" and found[8].text is None and found[9].text == "" and found[None].text == passage


def test_passages_without_sentence_ends_are_found(spark):
    draw = random.Random(5)
    names = [f"w{i}" for i in range(5000)]

    def text(words: int) -> str:
        return " ".join(draw.choices(names, k=words))

    passages = [text(60) for _ in range(40)] + ["la " * 60]
    rows = [(i * 100 + j, f"{text(30 + i)} {p} {text(20 + j)}") for i, p in enumerate(passages) for j in range(3)]
    found = {r.doc_id: r.text for r in sentences.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    left = 0
    for key, whole in rows:
        passage = passages[key // 100].split()
        if key % 100 == 0 and key // 100 < 40:
            assert found[key] == whole
        elif key % 100:
            own = whole.split()[: 30 + key // 100]
            assert found[key].startswith(" ".join(own[:-12]))
            left += " ".join(passage[:50]) in found[key] or " ".join(passage[-50:]) in found[key]
    assert left == 0


def test_rule_accuracies_are_recovered():
    import numpy as np

    draw = np.random.default_rng(3)
    good = draw.random(20_000) < 0.8
    cast = np.stack([np.where(draw.random(len(good)) < 0.2, weak_labels.SILENT, np.where(draw.random(len(good)) < right, good, ~good))
                     for right in (0.95, 0.9, 0.85, 0.8, 0.75, 0.7)], 1)
    codes, back, counts = np.unique(cast @ 3 ** np.arange(weak_labels.RULES), return_inverse=True, return_counts=True)
    likely, chances = weak_labels.estimate(codes, counts.astype(float))
    assert ((likely[back] > 0.5) == good).mean() > 0.93
    assert chances[1, :, 1] == pytest.approx([0.76, 0.72, 0.68, 0.64, 0.6, 0.56], abs=0.04)


def test_quality_separates_labelled_documents(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet").selectExpr("doc_id", "quality as truth")
    kept = weak_labels.classify_quality(spark.read.parquet(f"{medium_dir}/documents.parquet")).join(labels, "doc_id")
    share = {r.truth: r.kept for r in kept.groupBy("truth").agg({"kept": "count"}).withColumnRenamed("count(kept)", "kept").collect()}
    right = {r.truth: r["count"] for r in kept.filter("kept").groupBy("truth").count().collect()}
    assert right[1] / share[1] > 0.97 and right.get(0, 0) / share[0] < 0.7


def test_only_copies_are_dropped(spark):
    draw = random.Random(11)
    texts = [" ".join(draw.choices(VOCABULARY, k=80)) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (3, texts[3]), (None, texts[4]), (9, texts[4]), (5, texts[5]), (5, texts[5])]
    kept = corpus_pipeline.keep_one_copy(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter(
        [(None, texts[0]), (None, texts[1]), (7, texts[2]), (3, texts[3]), (9, texts[4]), (5, texts[5])])


@pytest.mark.parametrize("operator", [
    jaccard.jaccard_components, repetition.repetition_rules, mixing.mix_sources, mixing.mixed_documents, bpe.encode_documents,
    disclosure.find_disclosures, disclosure.sanitise, sentences.remove_repeated_passages, weak_labels.classify_quality])
def test_empty_table(operator, empty):
    assert operator(empty).collect() == []


def test_intermediate_tables_are_well_compressed(spark):
    table = tables.saved(spark.range(3), "numbers")
    assert table.count() == 3 and all(".zstd." in name for name in table.inputFiles())
