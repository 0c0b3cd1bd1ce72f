"""Corpus operators on small made-up texts, against brute force, the published tokenizer and odd rows."""

import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from civicprep.llm import bpe, jobs, language_id, line_dedup, quality_rules, simhash, source_mixing, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, failed string, key string, first string"
WORD = r"[^\x20\x09-\x0D]+"


def docs_of(spark, texts):
    """Documents with nulls and columns whose names clash with those used inside the operators."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    # made-up texts: null, empty, blank, one word, repeats, a very long word and a long text
    r = random.Random(7)
    words = ["alpha", "beta", "Gamma", "d#lta", "épsilon", "zeta!!", "|"]
    made = [" ".join(r.choice(words) for _ in range(r.randrange(60))).replace("beta beta", "beta\n") for _ in range(60)]
    return [None, "", " \t\n", "word", "a b c d e f " * 9, "x" * 5000, *made, made[3], made[3], " ".join(made * 4)]


def test_ledger_matches_brute_force(spark, texts):
    def measured(text):
        text = text or ""
        words = re.findall(WORD, text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        under = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(under)

    rows = quality_rules.ledger(docs_of(spark, texts)).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert got == {i: measured(t) for i, t in enumerate(texts)}


def test_policies_and_ablation_read_only_the_bits(spark):
    entries = spark.createDataFrame([(1, 0), (2, 1), (3, 3), (4, 4)], "doc_id int, failed long")
    assert [r.doc_id for r in entries.filter(quality_rules.passes(quality_rules.BASE)).collect()] == [1, 4]
    found = {r.rule: (r.n_failed, r.n_only) for r in quality_rules.ablation(entries, quality_rules.BASE).collect()}
    assert found == {"few_words": (2, 1), "repeated_passages": (1, 0)}


def test_keep_passing_keeps_columns(spark, texts):
    docs = docs_of(spark, [*texts, "this plain sentence has more than ten different words in a row today"])
    kept = quality_rules.keep_passing(docs)
    assert kept.columns == docs.columns
    assert len(texts) in {r.doc_id for r in kept.collect()}
    assert 4 not in {r.doc_id for r in kept.collect()}


def test_near_duplicates_match_brute_force(spark, texts):
    r = random.Random(2)
    base = [r.choice("abcdefghij") * 3 for _ in range(300)]
    copies = []
    for _ in range(150):  # made-up near copies: one word of the text changed
        words = list(base)
        words[r.randrange(300)] = "changed"
        copies.append(" ".join(words))
    all_texts = texts + copies
    prints = [simhash.fingerprint(t) for t in all_texts]
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    got = {x.doc_id: (int(x.fingerprint, 16), x.component_id) for x in simhash.near_duplicates(docs_of(spark, all_texts)).collect()}
    assert got == {i: (p, c) for i, (p, c) in enumerate(zip(prints, root))}


def test_hot_nodes_in_slices_give_the_same_groups(spark, monkeypatch):
    r = random.Random(4)
    values = [r.getrandbits(63) & ~0xFFFF | (1 << r.randrange(16)) for _ in range(40)] + [1 << i for i in range(60)]
    fps = spark.createDataFrame([(v,) for v in values], "fp long")

    def groups():
        from civicprep.operators.components import connected_components

        return {(x.node, x.component) for x in connected_components(simhash.links(fps)).collect()}

    whole = groups()
    monkeypatch.setattr(simhash, "SLICE", 7)
    assert groups() == whole and {c for n, c in whole if n in {1 << i for i in range(60)}} == {1}


def test_edit_distance_matches_builtin(spark):
    r = random.Random(3)
    pairs = [("".join(r.choice("abé\U0001f600") for _ in range(r.randrange(1, 12))), "".join(r.choice("abé") for _ in range(r.randrange(1, 12)))) for _ in range(1500)]
    rows = spark.createDataFrame(pairs, "x string, y string").withColumns({"a": F.split("x", ""), "b": F.split("y", "")})
    for k in (1, 3):
        assert rows.filter(line_dedup.within_edits(F.col("a"), F.col("b"), k) != (F.levenshtein("x", "y") <= k)).isEmpty()


def test_repeated_lines_with_a_hot_half(spark):
    r = random.Random(5)
    base, texts = "the quick brown fox jumps over the lazy dog again", []
    for _ in range(200):  # made-up typing errors in one line
        line = list(base)
        for _ in range(r.randrange(3)):
            i = r.randrange(len(line))
            line[i : i + r.randrange(2)] = r.choice(["", "x", "y"])
        texts.append("".join(line))
    near = lambda a, b: any(a[:i] + a[i + 1 :] in (b[:i] + b[i + 1 :], b) for i in range(len(a))) or any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    first = {t: texts.index(t) for t in texts}
    expected = {i for i, t in enumerate(texts) if first[t] != i or any(near(t, u) for u in first if first[u] < first[t] and u != t)}
    assert {x.id for x in line_dedup.repeated_lines(docs_of(spark, texts)).collect()} == expected


def test_dropping_lines_keeps_rows_and_columns(spark, texts):
    docs = docs_of(spark, [*texts, "short\nthis line stands twice\nend of one", "this line stands twice\n\nsomething else entirely"])
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_removed"] and got.count() == docs.count()
    last = {r.doc_id: r.text for r in got.collect()}
    assert last[len(texts)] == "short\nthis line stands twice\nend of one"
    assert last[len(texts) + 1] == "\nsomething else entirely"
    assert last[0] is None


def test_bpe_matches_the_published_tokenizer(spark, texts):
    from tokenizers import Tokenizer

    path = jobs.default_vocabulary()
    library = Tokenizer.from_file(path)
    r = random.Random(1)
    odd = ["".join(r.choice("aabΣσςİi Å\n\x1c'sLL12½中\U0001f600éẞ") for _ in range(30)) for _ in range(300)]
    every = [*texts, *odd, "<|startoftext|>a<|endoftext|>b"]
    encoded = bpe.encode(docs_of(spark, every), path)
    got = {r.doc_id: (r.token_ids, r.decoded) for r in bpe.decode(encoded, path).collect()}
    for i, text in enumerate(every):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (ids, library.decode(ids, skip_special_tokens=False))


def test_language_held_out_accuracy(spark, sf001):
    found = jobs.document_languages(spark, sf001).filter("held_out")
    truth = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    assert found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(spark, texts):
    got = {r.doc_id: r for r in language_id.identify(docs_of(spark, [*texts, "12 34"]), F.lit(True)).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, len(texts))] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language_id.identify(docs_of(spark, ["word"]), F.lit(False)).first().lang_pred == "und"


def test_suffix_automaton_reads_all_substrings():
    text = [1, 2, 1, 2, 2, 3, 1, 2]
    jumps = language_id.suffix_automaton(text)

    def reads(part):
        state = 0
        for c in part:
            if c not in jumps[state]:
                return False
            state = jumps[state][c]
        return True

    assert all(reads(text[i:j]) for i in range(8) for j in range(i, 9)) and not reads([2, 1, 1]) and not reads([3, 2])


def test_phrases_equal_a_plain_longest_match(texts):
    rand = random.Random(5)  # made-up languages
    big = [chr(0x4E00 + i) for i in range(150)]
    known = {"x": " ".join(t for t in texts[5:20] if t), "big": "".join(rand.choice(big) for _ in range(3000)), "y": "béta ZETA, d#d gamma"}
    plain = lambda t: re.sub(" +", " ", "".join(c.lower() if c.isalpha() else " " for c in t))

    def needed(text, source):
        n = at = 0
        while at < len(text):
            size = 1
            while at + size < len(text) and text[at : at + size + 1] in source:
                size += 1
            n, at = n + 1, at + size
        return n

    model = language_id.Languages(known)
    tried = [t for t in texts if t] + ["".join(rand.choice(big) for _ in range(200)), "Ωmega beta", known["big"][50:90]]
    counts, letters = model.phrases(tried)
    for text, found, n in zip(tried, counts, letters):
        text = plain(text)
        blocks = [text[i : i + language_id.BLOCK] for i in range(0, len(text), language_id.BLOCK)]
        assert n == len(text.replace(" ", ""))
        assert found.tolist() == [sum(needed(b, plain(known[name])) for b in blocks) for name in model.names]


def test_languages_of_a_large_script_differ(spark):
    # made-up languages: every word has letters that the other one lacks
    rand = random.Random(6)
    words = {lang: ["".join(chr(first + rand.randrange(900)) for _ in range(3)) for _ in range(300)] for lang, first in (("aa", 0x4E00), ("bb", 0x5200))}
    rows = [(i, " ".join(rand.choice(words[lang]) for _ in range(80)), lang) for i in range(120) for lang in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify(docs, F.col("doc_id") % 3 > 0).join(docs, "doc_id")
    assert found.filter("lang <> lang_pred").isEmpty()


def test_mix_meets_the_targets(spark):
    rows = [(i, "one two three four five " * (1 + i % 4), "en" if i % 3 else "de", f"s{(i * i) % 5}") for i in range(900)]
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, "", "en", "s1")], "doc_id int, text string, lang string, source string")
    even = {"lang": spark.createDataFrame([("en", 0.5), ("de", 0.5)], "lang string, share double")}
    mixed = source_mixing.mix(docs, targets=even).cache()
    assert mixed.count() == 902
    sums = {r.lang: r.n for r in mixed.groupBy("lang").agg(F.sum(F.col("n_tokens") * F.col("probability")).alias("n")).collect()}
    assert math.isclose(sums["en"], sums["de"], rel_tol=0.01)
    assert mixed.agg(F.max("probability")).first()[0] == 1.0
    assert source_mixing.mix(docs.limit(0)).count() == 0


def test_a_tiny_source_or_language_hardly_changes_the_mix(spark):
    rows = [(i, "one two three four five " * (20 + i % 4), "en" if i % 3 else "de", f"s{(i * i) % 5}") for i in range(900)]
    schema = "doc_id int, text string, lang string, source string"

    def kept(*more):
        mixed = source_mixing.mix(spark.createDataFrame([*rows, *more], schema))
        return {r.doc_id: r.probability for r in mixed.collect()}

    usual, tiny = kept(), kept((900, "one two three", "en", "new"), (901, "one two three", None, "s1"))
    assert tiny[900] == tiny[901] == 1.0
    assert math.isclose(sum(usual.values()), sum(tiny[i] for i in usual), rel_tol=0.03)


def test_mix_keeps_to_a_budget(spark):
    rows = [(i, "one two three four", "en", "large" if i % 10 else "small") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    even = {"source": spark.createDataFrame([("large", 0.5), ("small", 0.5)], "source string, share double")}
    sums = source_mixing.mix(docs, targets=even, budget=1000).groupBy("source").agg(F.sum(F.col("n_tokens") * F.col("probability")))
    assert {k: round(n) for k, n in sums.collect()} == {"small": 200, "large": 800}


def test_token_rollup_is_idempotent_and_takes_back(spark, texts, out_dir):
    counts = token_counts.count(docs_of(spark, texts))
    rollup = f"{out_dir}/rollup"
    for _ in range(2):  # delivered twice
        token_counts.commit(rollup, "day 1", token_counts.changes(None, counts))
    words = token_counts.totals(spark, rollup).filter("tokenizer = 'words-1'").agg(F.sum("n_docs"), F.sum("n_tokens")).first()
    assert tuple(words) == (len(texts), sum(len(re.findall(WORD, t or "")) for t in texts))
    revised = counts.withColumn("n_tokens", F.col("n_tokens") + 1)
    token_counts.commit(rollup, "day 2", token_counts.changes(counts, revised))
    assert token_counts.totals(spark, rollup).filter("tokenizer = 'words-1'").agg(F.sum("n_tokens")).first()[0] == words[1] + len(texts)
    token_counts.commit(rollup, "day 3", token_counts.changes(revised, counts.limit(0)))
    assert token_counts.totals(spark, rollup).isEmpty()


def test_empty_tables(spark):
    none = docs_of(spark, ["x"]).limit(0)
    assert quality_rules.ledger(none).isEmpty() and simhash.near_duplicates(none).isEmpty()
    assert line_dedup.drop_repeated_lines(none).isEmpty() and language_id.identify(none, F.lit(True)).isEmpty()
    assert bpe.fingerprints(none, jobs.default_vocabulary()).isEmpty()
