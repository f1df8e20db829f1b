"""Hash trees, word tokens and the comparison of sources, against brute force on made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillwise.llm import byte_bpe, divergence, merkle, token_files, word_bpe


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def climb(nodes):
    """The root over some digests, and the siblings on each one's way up."""
    ways = [[] for _ in nodes]
    below = [[at] for at in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 2, len(nodes))) for at in range(0, len(nodes), 2)]
        for run in runs:
            for at in run:
                for leaf in below[at]:
                    ways[leaf].append(([nodes[other] for other in run if other < at], [nodes[other] for other in run if other > at]))
        below = [sum((below[at] for at in run), []) for run in runs]
        nodes = [digest(*(nodes[at] for at in run)) for run in runs]
    return nodes[0], ways


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_rows_are_checked_as_by_hashing_every_way(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    sizes = {None: 1, "": 2, "de": 5, "en": 11, "ü": 8}
    rows = [(100 * at + n, lang, digest(f"{lang}{n}"), digest(f"{lang}{n}", "!" * (n % 3 == 1))) for at, (lang, size) in enumerate(sizes.items()) for n in range(size)]
    trees = {lang: climb([row[2] for row in rows if row[1] == lang]) for lang in sizes}
    order = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    root, tops = climb([trees[lang][0] for lang in order])
    expected = {}
    for lang in sizes:
        for row, way in zip([row for row in rows if row[1] == lang], trees[lang][1], strict=True):
            way, folded = way + tops[order.index(lang)], row[3]
            for before, after in way:
                folded = digest(*before, folded, *after)
            proof = digest(*(text for before, after in way for text in before + after))
            expected[row[0]] = (row[2], trees[lang][0], root, proof, folded, row[2] == row[3])
    random.Random(1).shuffle(rows)
    found = merkle.check_rows(spark.createDataFrame(rows, "doc_id bigint, lang string, leaf string, received string"), "lang", "received").collect()
    assert {row[0]: tuple(row[1:]) for row in found} == expected


def test_row_digests_and_odd_rows(spark, odd_rows, no_rows):
    row = spark.createDataFrame([(12, None, "né")], "n int, a string, b string").select(merkle.row_digest(F.col("n"), F.col("a"), F.col("b"))).first()
    assert row[0] == digest("2:12", "-", "3:né")
    signed = lambda rows: rows.withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("text")))
    found = merkle.check_rows(signed(odd_rows), "id", "leaf").collect()
    assert len(found) == odd_rows.count() and all(row["verified"] for row in found)
    assert merkle.check_rows(signed(no_rows), "id", "leaf").count() == 0


@pytest.fixture(scope="module")
def word_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_are_merged_as_by_the_library(spark, small_dir, odd_rows, no_rows, word_file):
    library = Tokenizer.from_file(word_file)
    for rows in (spark.read.parquet(f"{small_dir}/documents.parquet"), odd_rows, no_rows):
        tokens = word_bpe.decode(word_bpe.encode(rows, word_file), word_file)
        expected = Counter()
        for row in rows.collect():
            ids = library.encode(row["text"] or "", add_special_tokens=False).ids
            expected[row["doc_id"], library.decode(ids, skip_special_tokens=False), *ids] += 1
        assert Counter((row["doc_id"], row["decoded"], *row["ids"]) for row in tokens.collect()) == expected
    digests = word_bpe.token_round_trip(odd_rows.where("doc_id = 6"), word_file).first()
    ids = library.encode("one two three", add_special_tokens=False).ids
    assert tuple(digests) == (6, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))


def test_made_up_texts_are_encoded_as_by_the_library(word_file, monkeypatch):
    monkeypatch.setattr(word_bpe, "KEPT_WORDS", 1000)
    encoder, library, draw = word_bpe._encoder(open(word_file, encoding="utf-8").read()), Tokenizer.from_file(word_file), random.Random(2)
    letters = "aabbcdeth'sΣσΑİß1٣²<|>ȩ́́  \x1c\x85　漢字🙂‍.,!\n\tAŊǅ"
    texts = ["".join(draw.choices(letters, k=draw.randrange(60))) for _ in range(3000)]
    texts += ["a<|endoftext|>b", "<|startoftext|><|endoftext|> x", "A" * 5000, "the" * 3000, "ΑΣ ΣΑΣ"]
    for at in range(0, len(texts), 100):
        for text, ids in zip(texts[at : at + 100], encoder.encode(texts[at : at + 100]), strict=True):
            assert memoryview(ids).cast("i").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_byte_tokens_match_the_library(tokenizer_file):
    encoder, library, draw = byte_bpe.byte_encoder(open(tokenizer_file, encoding="utf-8").read()), Tokenizer.from_file(tokenizer_file), random.Random(4)
    parts = ["a", "the", "'s", " ", "  ", "\n", "é", "中", "1", "!!", "<|endoftext|>", "\xa0", "\x1c", "ing", "🙂", "́", "x" * 900]
    for _ in range(1000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 30)))
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_token_files_are_read_selectively(spark, odd_rows, tokenizer_file, tmp_path):
    """Rows by id, and metadata alone, come from the files without reading the other tokens."""
    token_files.write_tokens(odd_rows, str(tmp_path / "tokens"), tokenizer_file, end_id=2)
    stored = spark.read.parquet(str(tmp_path / "tokens"))
    some, lengths = stored.where("doc_id between 4 and 5"), stored.select("doc_id", "n_tokens")
    assert sorted(row["doc_id"] for row in some.collect()) == [4, 5] and lengths.count() == odd_rows.count()
    plan = lambda rows: rows._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(doc_id,4)" in plan(some)
    assert "tokens:array" in plan(some) and "tokens:array" not in plan(lengths)
    read = sorted(token_files.read_tokens(spark, str(tmp_path / "tokens")).collect(), key=lambda row: row["start"])
    assert [row["doc_id"] for row in read] == sorted((row["doc_id"] for row in odd_rows.collect()), key=lambda key: (key is not None, key))


def audit(rows, least, top):
    terms = lambda text: re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        counts[lang, source].update(terms(text))
        documents[lang].update(set(terms(text)))
    out = set()
    for lang in documents:
        kept = [term for term, n in documents[lang].items() if n >= least]
        def shares(count):
            total = sum(count[term] for term in kept)
            return {term: 1 + 10**9 * (count[term] + 5) // (total + 5 * len(kept)) for term in kept}
        of = {source: shares(count) for (where, source), count in counts.items() if where == lang}
        whole = shares(sum((count for (where, _), count in counts.items() if where == lang), Counter()))
        for source, own in of.items():
            gaps = {other: sum(abs(own[term] - theirs[term]) for term in kept) for other, theirs in of.items() if other != source}
            more = {term: own[term] - whole[term] for term in kept if counts[lang, source][term] and own[term] > whole[term]}
            for part, values, limit in (("pair", gaps, None), ("term", more, top)):
                ranked = sorted(values.items(), key=lambda item: (-item[1], item[0].encode()))[:limit]
                out |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("block", [3, 256])
def test_sources_are_compared_as_over_all_terms(spark, small_dir, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", block)
    monkeypatch.setattr(divergence, "SLICE_TERMS", 16)
    monkeypatch.setattr(divergence, "KEPT_COUNTS", 500)
    draw, words = random.Random(6), [f"w{chr(97 + n)}" for n in range(26)] + ["É", "é", "TOP", "top"]
    rows = [(draw.choice(["en", "fr", None]), draw.choice(["s1", "s2", "s3", "s4", "s5", None]), " ".join(draw.choices(words[: draw.randint(3, 30)], k=draw.randint(0, 9)))) for _ in range(300)]
    rows += [("en", "s1", "wa wb")] * 40 + [("en", "s2", "wa wb")] * 7 + [("en", "bare", None), ("xx", "a", "seldom"), ("xx", "b", "1 2"), ("yy", "alone", "word")]
    found = divergence.audit_sources(spark.createDataFrame(rows, "lang string, source string, text string").withColumn("count", F.lit("x")), 10, 3).collect()
    assert len(found) == len(set(found)) and {tuple(row) for row in found} == audit(rows, 10, 3)
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert divergence.audit_sources(documents.limit(0)).count() == 0
    if block == 256:
        monkeypatch.undo()
        expected = audit([(row["lang"], row["source"], row["text"]) for row in documents.collect()], 30, 50)
        assert {tuple(row) for row in divergence.document_source_audit(spark, small_dir).collect()} == expected
