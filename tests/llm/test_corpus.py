"""Each corpus operator against a plain computation on small, made-up documents with odd rows."""

import hashlib
import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aidlens.llm import (bpe, components, decontaminate, hashing, language_model, line_runs, near_duplicates,
                         quality_rules, repeated_passages, sharding, toxicity, url_rules)

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, kept int"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list:
    """Invented word sequences: copies, near copies, shared lines, odd and missing texts."""
    rng = np.random.default_rng(7)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "ne", "ru", "sé", "to", "vu"], rng.integers(1, 4)))
    line = lambda n: " ".join(word() for _ in range(n)) + "."
    plain = ["\n".join(line(12) for _ in range(6)) for _ in range(12)]
    shared = "\n".join(line(15) for _ in range(4))
    near = []
    for _ in range(8):
        words = plain[0].split(" ")
        for at in rng.choice(len(words), rng.integers(1, 3), replace=False):
            words[at] = word()
        near.append(" ".join(words))
    odd = [None, "", " \n\t ", "x", "X y", "a a a a a a a a a", "\n".join(["same line here."] * 5), "é" * 50, "😀 !! ##",
           line(5000)]
    return plain + plain[:3] + near + [line(7) + " " + shared + "\n" + line(9) for _ in range(3)] + odd


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else "aa", "s", "clash", 9) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, size=5):
    words = WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_shingle_hashes_tell_sets_apart(texts):
    sets = list(hashing.shingle_sets(pa.array(texts.values(), pa.string())))
    assert [len(s) for s in sets] == [len(shingles(t)) for t in texts.values()]
    for (a, x), (b, y) in combinations(enumerate(sets), 2):
        assert len(np.intersect1d(x, y)) == len(shingles(texts[a]) & shingles(texts[b]))


def test_near_duplicate_groups_are_the_linked_ones(docs, texts, nothing):
    group = {i: i for i in texts}
    for a, b in combinations(texts, 2):
        x, y = shingles(texts[a]), shingles(texts[b])
        if x and 100 * len(x & y) >= 85 * len(x | y):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    found = {r.id: (r.n_shingles, r.component) for r in near_duplicates.near_duplicate_groups(docs, 85).collect()}
    assert found == {i: (len(shingles(texts[i])), g) for i, g in group.items()}
    kept = near_duplicates.keep_one_of_each_group(docs, 85)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, g in group.items() if i == g}
    assert near_duplicates.near_duplicate_groups(nothing, 85).count() == 0


@pytest.mark.parametrize("percent", [85, 80])
def test_similar_texts_are_linked_when_other_texts_come_between_them(spark, percent):
    before, shared, after = ([f"{name}{i}" for i in range(n)] for name, n in (("a", 20), ("b", 60), ("c", 20)))
    whole = before + shared + after
    # Texts 2 to 4 are parts of the first two and lead every bucket that these have in common.
    texts = [whole, ["x"] + whole[1:], before + shared, shared + after, shared]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "id long, text string")
    sets = docs.select("id", F.array(F.lit(1).cast("long")).alias("bands"))
    found = components.connected_components(near_duplicates.similar_pairs(sets, docs, percent)).collect()
    assert {(r.node, r.component) for r in found} == {(0, 0), (1, 0)}


def test_pipeline_drops_copies_that_agree_by_80_percent(spark):
    words = [f"w{i}" for i in range(200)]
    near = words[:60] + ["x"] + words[61:120] + ["y"] + words[121:180] + ["z"] + words[181:]
    near[30] = "v"
    assert 0.80 <= len(shingles(" ".join(words)) & shingles(" ".join(near))) / len(
        shingles(" ".join(words)) | shingles(" ".join(near))) < 0.85
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(near))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.near_dedup(spark, docs, "").collect()] == [1]
    assert near_duplicates.keep_one_of_each_group(docs, 85).count() == 2
    assert near_duplicates.banding(85) == (32, 6) and near_duplicates.banding(80) == (38, 5)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_text_statistics(docs, texts, nothing):
    found = quality_rules.document_verdicts(docs).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r.doc.doc_id] or ""
        words = WORDS.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r.base_failed and r.kept)
    kept = quality_rules.keep_sound_documents(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {r.doc.doc_id for r in found if r.kept}
    assert quality_rules.document_verdicts(nothing).count() == 0


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x/", "block"), ("a.com", "/x/y", "allow"), ("b.a.com", "/x/", "allow"),
             ("net", "/x", "block")]
    urls = [None, "", "no scheme", "http://", "http://a.com", "http://A.com/x/1?q#f", "http://c.a.com/x/yz", "ftp://b.a.com/x/",
            "http://xa.com/x/", "http://a.net/x", "http://a.net/y", "s://u://a.com/x/"] + ["http://a.com/x/1"] * 300
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_rules.match_urls(pages, spark.createDataFrame(rules, url_rules.RULE_SCHEMA)).collect()
    assert len(found) == len(urls)
    for r in found:
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[r.page.page_id] or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fitting = [(len(h + p), h + p, v) for h, p, v in rules if f".{host}".endswith("." + h) and path.startswith(p)]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *(max(fitting)[1:] if fitting else (None, "allow")))


def test_shards_are_even_gapless_and_keep_copies_together(spark, nothing):
    texts = ["copy"] * 90 + [f"own {i}" for i in range(200)] + [None, "", "pair", "pair"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.assign_shards(docs, 4).toPandas()
    count = rows.groupby("shard").size()
    assert len(rows) == len(texts) and len(count) == 4 and count.max() - count.min() <= 1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in rows.groupby("shard"))
    assert rows[rows.doc_id < 90].groupby("shard").size().max() >= 60
    assert sharding.assign_shards(nothing, 4).count() == 0


def test_contained_items(spark, docs, texts, nothing):
    clean = lambda t: re.findall(r"[^\W_]+", (t or "").lower())
    runs = lambda t: {tuple(clean(t)[i:i + 5]) for i in range(max(1, len(clean(t)) - 4))} if clean(t) else set()
    parts = {1: texts[1].split("\n")[2], 2: " ".join(texts[2].split()[5:40]), 3: None, 4: "", 5: "nowhere to be found in here", 6: "x"}
    items = spark.createDataFrame(list(parts.items()), "item_id long, text string")
    expected = {(d, i) for d, t in texts.items() for i, x in parts.items() if runs(x) and len(runs(x) & runs(t)) >= 0.8 * len(runs(x))}
    found = decontaminate.contained_items(docs, items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and len(expected) >= 4
    left = {r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()}
    assert left == set(texts) - {d for d, _ in expected}
    assert decontaminate.contained_items(nothing, items).count() == 0


def test_repeated_line_runs_go_and_no_line_is_lost(docs, texts, nothing):
    kept = {r.doc_id: r.text for r in line_runs.delete_repeated_runs(docs).collect()}
    lines = lambda t: [" ".join(x.lower().split()) for x in (t or "").split("\n") if x.strip()]
    assert {x for t in texts.values() for x in lines(t)} == {x for t in kept.values() for x in lines(t)}
    seen = set()
    for i, text in texts.items():
        own = lines(kept.get(i))
        assert not [k for k in zip(own, own[1:], own[2:]) if k in seen]
        seen |= set(zip(lines(text), lines(text)[1:], lines(text)[2:]))
    assert set(range(12, 15)).isdisjoint(kept)  # whole copies
    assert line_runs.repeated_runs(nothing).count() == 0


def test_single_long_lines_and_pairs_of_short_lines_are_found(spark):
    long = "one two three four five six seven eight nine ten"
    texts = [f"top\n{long}\nend", f"other\n{long}\nlast", long, "p q\na b\nc d\nr s", "t\na b\nc d\nu", "v\na b\nw"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.id, r.first_line, r.last_line, r.earlier_id, r.earlier_line) for r in line_runs.repeated_runs(docs).collect()}
    assert found == {(1, 1, 1, 0, 1), (2, 0, 0, 0, 1), (4, 1, 2, 3, 1)}


def test_repeated_passages_have_their_offsets(docs, texts, nothing):
    found = repeated_passages.repeated_passages(docs)
    rows = found.collect()
    first, *later = [i for i, t in texts.items() if t and texts[24].split("\n")[1] in t]
    assert set(later) <= {r.id for r in rows} and first not in {r.id for r in rows}
    for r in rows:
        assert len(WORDS.findall(texts[r.id][r.start:r.end])) == r.n_words
    for r in repeated_passages.remove_passages(docs, found).collect():
        text = texts[r.doc_id]
        for start, end in sorted([(x.start, x.end) for x in rows if x.id == r.doc_id], reverse=True):
            text = text[:start] + text[end:]
        assert r.text == text
    assert repeated_passages.repeated_passages(nothing).count() == 0


def test_passages_without_an_end_are_found_inside_sentences(spark):
    rng = np.random.default_rng(11)
    some = lambda n: " ".join(f"w{i}" for i in rng.integers(0, 10**6, n))
    shared = [some(50) for _ in range(100)] + [" ".join(["again"] * 50)]
    texts = [f"{some(9)} {x} {some(7)}" for x in shared] + [f"{some(12)} {x} {some(15)}" for x in shared]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = repeated_passages.repeated_passages(docs).where("id <> earlier_id").collect()
    assert {(r.id, r.earlier_id) for r in rows} >= {(i + 101, i) for i in range(101)}
    assert all(texts[r.id][r.start:r.end] in texts[r.earlier_id] for r in rows)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_encoding_equals_the_library_and_decodes(docs, texts, nothing, vocabulary):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(vocabulary)
    library.no_truncation()
    rows = bpe.encode_and_decode(docs, vocabulary).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.token_ids == ids and r.decoded_text == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_and_decode(nothing, vocabulary).count() == 0


def test_encoder_on_random_text(vocabulary):
    from tokenizers import Tokenizer
    with open(vocabulary, encoding="utf-8") as f:
        encoder = bpe.WordEncoder(f.read())
    rng = np.random.default_rng(3)
    pieces = ["a", "B", "the", "ing", "'s", "'", " ", "\n", "7", "é", "e\u0301", "ß", "Σ", "\x1c", "\u00a0", "<|endoftext|>", "<|", "!!", "日"]
    texts = ["".join(rng.choice(pieces, rng.integers(0, 40))) for _ in range(2000)]
    library = Tokenizer.from_file(vocabulary)
    assert [x.tolist() for x in encoder.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_disguised_words_are_restored(docs):
    # Made up for the test: harmless words in disguised spelling.
    counts = sum(toxicity.trigram_counts(pa.array(["the garden wall and the stone garden " * 20])) for _ in range(2))
    decoder = toxicity.Decoder(counts)
    for text in ("g4rd3n", "g a r d e n", "gaaaarden", "g@rd3n"):
        assert "garden" in decoder.restored(f"the {text} wall").split()
    assert decoder.restored("the garden wall") == "the garden wall"


def test_toxicity_of_held_out_documents(spark, nothing):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(600):
        words = list(rng.choice(["kalo", "mine", "ruto", "vuse", "lomi", "toka"], 30))
        if i % 4 == 0:
            words[int(rng.integers(30))] = "grumble" + str(rng.choice(["", "s", "r", "d"]))  # stands for a toxic word
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    rows += [(600, None, 0), (601, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.toxicity_scores(docs, docs.where("doc_id % 3 <> 1"), ["doc_id"]).toPandas().set_index("doc_id").score
    held = [(scored[i], y) for i, _, y in rows[:600] if i % 3 == 1]
    assert len(scored) == len(rows) and scored.between(0, 1).all()
    assert np.mean([(s >= 0.7) == y for s, y in held]) > 0.97
    assert set(toxicity.toxicity_scores(docs, docs.where("toxic > 1"), ["doc_id"]).toPandas().score) == {0.0}
    assert toxicity.toxicity_scores(docs.limit(0), docs.limit(0), ["doc_id"]).count() == 0


def test_language_models_against_plain_counts(spark, nothing):
    texts = ["red blue red blue green", "Red blue", None, "", "green green green", "blue"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in language_model.score_documents(docs, docs.where("doc_id < 2")).collect()}
    words = [(t or "").lower().split() for t in texts]

    def loss(own, corpus):
        one, two = Counter(w for t in corpus for w in t), Counter(p for t in corpus for p in zip(t, t[1:]))
        alone = lambda w: (one[w] + 1) / (sum(one.values()) + 4)  # three words and the unknown one
        return np.mean([-np.log(0.7 * two[own[i - 1], w] / max(1, one[own[i - 1]]) + 0.3 * alone(w) if i else alone(w))
                        for i, w in enumerate(own)])

    for i, own in enumerate(words):
        assert rows[i].n_tokens == len(own)
        if own:
            assert rows[i].target_loss == pytest.approx(loss(own, words[:2]))
            assert rows[i].background_loss == pytest.approx(loss(own, words))
        else:
            assert rows[i].difference is None
    assert language_model.score_documents(nothing, nothing).count() == 0


def test_rare_words_and_pairs_count_in_large_corpora(spark, monkeypatch):
    monkeypatch.setattr(language_model, "RANGE_BYTES", 1 << 12)
    texts = ["red blue " * 2000] * 3 + ["rare words here", "rare words there", "here words rare"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = {r.doc_id: r for r in language_model.score_documents(docs, docs.where("doc_id = 3")).collect()}
    alone = lambda n: (n + 1) / (12009 + 7)  # six words and the unknown one
    expected = [alone(3), 0.7 * 2 / 3 + 0.3 * alone(3), 0.7 * 1 / 3 + 0.3 * alone(2)]
    assert rows[3].background_loss == pytest.approx(-np.log(expected).mean())
    assert rows[3].difference < rows[4].difference < rows[5].difference < rows[0].difference


def test_pipeline_keeps_clean_documents(spark, tmp_path, docs, texts):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    leak = " ".join(texts[3].split()[4:30])
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path))
    assert rows.columns == [*docs.columns, "token_ids", "decoded_text"]
    kept = {r.doc_id for r in rows.collect()}
    assert {1, 2, *range(4, 12)} <= kept and not kept & {3, 12, 13, 14}
