"""Corpus operators against brute force, on made-up rows and on the small documents table."""

import json
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillwise.llm import decontamination, html_text, language_id, near_duplicates, packing, pseudonyms, quality, sharding, token_counts, token_files

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet")


def texts_of(documents):
    return {row["doc_id"]: row["text"] or "" for row in documents.collect()}


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def test_leaks_match_a_scan_for_every_window(spark, small_dir, documents):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))
    windows = {}
    for item in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect():
        of = words(item["text"])
        for at in range(max(1, len(of) - 9) if of else 0):
            windows.setdefault(tuple(of[at : at + 10]), set()).add(item["item_id"])
    expected = {}
    for key, text in texts_of(documents).items():
        of, hit, items = words(text), set(), set()
        for size in {len(window) for window in windows}:
            for at in range(len(of) - size + 1):
                if found := windows.get(tuple(of[at : at + size])):
                    items |= found
                    hit.update(range(at, at + size))
        expected[key] = (len(of), len(hit), len(items))
    found = decontamination.benchmark_leaks(spark, small_dir).collect()
    assert {row["doc_id"]: (row["n_words"], row["n_hit"], row["n_items"]) for row in found} == expected
    assert any(row["contaminated"] for row in found)


def test_phrases_in_blocks_and_proximity(spark, odd_rows, no_rows, monkeypatch):
    items = spark.createDataFrame([(1, "Two THREE"), (2, "one three"), (3, None), (None, "id here"), (4, "three one")], "item_id bigint, text string")
    index = decontamination.build_index(odd_rows)
    exact = [(row["id"], row["items"]) for row in decontamination.search(index, items).collect() if row["items"]]
    assert sorted(exact, key=str) == [(6, ["1"]), (6, ["1"]), (None, [""])]
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 1)
    near = [(row["id"], row["items"]) for row in decontamination.search(index, items, within=2).collect() if row["items"]]
    assert sorted(near, key=str) == [(6, ["1", "2", "4"]), (6, ["1", "2", "4"]), (None, [""])]
    assert decontamination.find_leaks(no_rows, items).count() == 0
    assert decontamination.find_leaks(odd_rows, items.limit(0)).count() == odd_rows.count()


def test_quality_measures(spark, documents, odd_rows, no_rows):
    for rows in (documents, odd_rows.withColumn("source", F.lit(None).cast("string"))):
        expected = Counter()
        for row in rows.collect():
            text = row["text"] or ""
            words = WORDS.findall(text)
            runs = [tuple(words[at : at + 8]) for at in range(len(words) - 7)]
            times, repeated = Counter(runs), set()
            for at, run in enumerate(runs):
                if times[run] > 1:
                    repeated.update(range(at, at + 8))
            lines = [line for line in text.split("\n") if WORDS.search(line)]
            expected[row["doc_id"], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)] += 1
        found = quality.judge(rows).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        assert Counter(map(tuple, found.collect())) == expected
    assert quality.judge(no_rows.withColumn("source", F.lit("a"))).count() == 0


def test_documents_of_boilerplate_are_rejected(spark):
    """Thirty made-up pages of one host share a long line; only some have words of their own."""
    shared = " ".join(f"shared{n}" for n in range(30))
    own = lambda n: "\n" + " ".join(f"own{n}x{at}" for at in range(25))
    rows = [(n, shared + (own(n) if n % 2 else ""), "host") for n in range(30)] + [(99, shared, "other")]
    kept = {row["doc_id"] for row in quality.judge(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).where("kept").collect()}
    assert kept == {n for n in range(30) if n % 2} | {99}


def test_a_document_delivered_many_times_is_no_boilerplate(spark):
    rows = [(1, " ".join(f"word{n}" for n in range(40)), "host")] * 25
    assert quality.judge(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).where("kept").count() == 25


def test_token_counts_match_the_library(spark, documents, odd_rows, no_rows, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    for rows in (documents, odd_rows, no_rows):
        expected = Counter((row["doc_id"], len(library.encode(row["text"] or "", add_special_tokens=False).ids)) for row in rows.collect())
        assert Counter((row["id"], row["n_tokens"]) for row in token_counts.count_tokens(rows, tokenizer_file).collect()) == expected
    counts, parts = token_counts._compiled(open(tokenizer_file, encoding="utf-8").read()), ["a", "the", "'s", " ", "\n", "é", "中", "1", "!!", "<|endoftext|>", "\xa0", "\x1c", "ing"]
    draw = random.Random(3)
    for _ in range(300):
        text = "".join(draw.choices(parts, k=draw.randint(0, 30)))
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert [token_counts.count_text(text, counts, size) for size in (1 << 16, 5)] == [expected] * 2, text


def test_token_files_round_trip(spark, documents, odd_rows, no_rows, tokenizer_file, tmp_path):
    library = Tokenizer.from_file(tokenizer_file)
    for number, rows in enumerate((documents, odd_rows, no_rows)):
        path = str(tmp_path / str(number))
        token_files.write_tokens(rows, path, tokenizer_file, end_id=2)
        expected = Counter((row["doc_id"], *library.encode(row["text"] or "", add_special_tokens=False).ids, 2) for row in rows.collect())
        read = token_files.read_tokens(spark, path)
        assert Counter((row["doc_id"], *row["tokens"]) for row in read.collect()) == expected
        start = 0
        for row in sorted(token_files.token_digests(read).collect(), key=lambda row: row["start"]):
            assert row["start"] == start
            start += row["n_tokens"]
    ids = np.array([*library.encode("one two three").ids, 2], "<u4").tobytes()
    sums = token_files.token_digests(token_files.read_tokens(spark, str(tmp_path / "1"))).where("doc_id = 6").collect()
    assert [row["ids_crc32"] for row in sums] == [zlib.crc32(ids)] * 2


def test_units_are_found_when_few_are_kept(tokenizer_file, monkeypatch):
    monkeypatch.setattr(token_counts, "KEPT_UNITS", 3)
    text = "one two three four five six one two seven one eight two"
    counts = token_counts.UnitCounts(json.loads(open(tokenizer_file, encoding="utf-8").read()))
    assert counts.of(token_counts.UNITS.findall(text)) == len(Tokenizer.from_file(tokenizer_file).encode(text, add_special_tokens=False).ids)


def test_languages_of_held_out_documents(spark, small_dir, odd_rows, no_rows):
    found = language_id.document_languages(spark, small_dir).where("held_out").join(spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.85 * found.count()
    dictionaries = language_id.learn_dictionaries(spark.createDataFrame([("en", "one two three"), ("fr", "un deux trois"), (None, "x")], "lang string, text string"))
    odd = {row["doc_id"]: (row["lang_pred"], row["id"]) for row in language_id.identify_language(odd_rows, dictionaries).collect()}
    assert odd[6] == ("en", "x") and {odd[key][0] for key in (1, 2, 3, 4)} == {"und"}
    assert language_id.identify_language(no_rows, {}).count() == 0
    assert language_id.learn_dictionaries(no_rows.withColumn("lang", F.lit("en"))) == {}


def test_near_duplicates_match_all_pairs(spark, odd_rows, no_rows, monkeypatch):
    """Made-up copies with ever more changed words, compared in several blocks."""
    draw = random.Random(4)
    base = [f"w{n}" for n in range(60)]
    texts = [" ".join(word if draw.random() > share else f"x{draw.random()}" for word in base) for share in (0, 0.01, 0.02, 0.03, 0.05) for _ in range(12)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").union(odd_rows.select(F.col("doc_id") + 100, "text"))
    sets = {row["doc_id"]: {tuple(row["text"].split()[at : at + 4]) for at in range(max(1, len(row["text"].split()) - 3))} for row in rows.collect() if row["doc_id"] is not None and (row["text"] or "").split()}
    label = {row["doc_id"]: row["doc_id"] for row in rows.collect() if row["doc_id"] is not None}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 8)
    found = near_duplicates.near_duplicates(rows, size=4).collect()
    assert len(found) == rows.count()
    assert {row["doc_id"]: row["component_id"] for row in found if row["doc_id"] is not None} == label
    assert all(row["kept"] == (row["component_id"] in (row["doc_id"], None)) for row in found)
    assert near_duplicates.near_duplicates(no_rows).count() == 0


def test_pseudonyms_keep_format_and_links(spark, odd_rows, no_rows):
    """All personal data here is made up."""
    key = b"test"
    values = ["4111111111111111", "2024-02-29", "31/12/1999", "10.20.30.40", "+1 (017) 555-7713", "DE89 3704 0044 0532 0130 00", "jo.doe7@mail.example.com", "token=24be64439e3e49cf46b2d7c90f3602a3d0b907ff"]
    for value in values:
        new, count = pseudonyms.pseudonymise(f"see {value}, {value}.", key)
        first, second = new[4:-1].split(", ")
        assert count == 2 and first == second != value
        assert re.sub(r"[a-z]|\d+" if "." in value else r"[a-z]|\d", "9", first.lower()) == re.sub(r"[a-z]|\d+" if "." in value else r"[a-z]|\d", "9", value.lower())
    card = pseudonyms.pseudonymise(values[0], key)[0]
    assert pseudonyms.check_digit(card[:-1]) == card[-1]
    for size in (2, 10, 97, 1000):
        assert sorted(pseudonyms.permute(value, size, key) for value in range(size)) == list(range(size))
    same = {row["doc_id"]: row["text"] for row in pseudonyms.protect(odd_rows, key).where("n_replaced = 0").collect()}
    assert len(same) == 7 and same[1] is None and same[2] == ""
    assert pseudonyms.protect(no_rows, key).count() == 0


def test_packing(spark, odd_rows, no_rows):
    lengths, counts = np.array([1, 2, 3, 10, 11, 50]), np.array([5, 1, 7, 2, 9, 1])

    def padded(bounds):
        return sum(count * min(bound for bound in bounds if bound >= length) for length, count in zip(lengths, counts, strict=True))

    choices = [(a, b, 50) for a in lengths for b in lengths]
    assert padded(packing.best_boundaries(lengths, counts, 3)) == min(map(padded, choices))
    packed = packing.pack(odd_rows, F.length("text"), buckets=3, batch_tokens=40).collect()
    assert len(packed) == odd_rows.count()
    batches = Counter(row["batch"] for row in packed)
    assert all(row["n_tokens"] <= row["padded_to"] for row in packed)
    assert all(batches[row["batch"]] == 1 or batches[row["batch"]] * row["padded_to"] <= 40 for row in packed)
    assert packing.pack(no_rows, F.length("text")).count() == 0


def test_shards_are_even_and_stable(spark, odd_rows, no_rows):
    names = [f"s{n}" for n in range(10)]
    table, fewer = sharding.fill_table(names, 10_007), sharding.fill_table(names[:-1], 10_007)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    moved = sum(a != b for a, b in zip(table, fewer, strict=True) if a != 9)
    assert moved < 0.1 * len(table)
    placed = sharding.place(odd_rows, names).collect()
    assert len(placed) == odd_rows.count() and len({row["shard"] for row in placed if row["doc_id"] == 6}) == 1
    assert sharding.place(no_rows, names).count() == 0


def test_shards_are_written_in_files_of_bounded_size(spark, tmp_path, odd_rows):
    """Half of the made-up rows have no key and so share a shard; the column names clash with inner ones."""
    rows = spark.range(2000).selectExpr("if(id < 1000, null, id) doc_id", "repeat(cast(id as string), 25) text", "id row", "id _pieces")
    placed = sharding.place(rows, ["a", "b", "c"])
    # Spark would write pieces as small as these together.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sharding.write_shards(placed, str(tmp_path / "sized"), piece_bytes=10_000)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    written = spark.read.schema(placed.schema).parquet(str(tmp_path / "sized"))
    assert sorted(map(tuple, written.collect()), key=str) == sorted(map(tuple, placed.collect()), key=str)
    hot = placed.where("doc_id is null").first()["shard"]
    pieces = {name: len(list((tmp_path / "sized" / f"shard={name}").glob("*.parquet"))) for name in "abc"}
    assert pieces[hot] == max(pieces.values()) > 1
    sharding.write_shards(sharding.place(odd_rows, ["a"]), str(tmp_path / "odd"))
    assert spark.read.parquet(str(tmp_path / "odd")).count() == odd_rows.count()


def test_main_text_of_pages(spark):
    """Made-up pages: one host marks its article, the other one does not."""
    marked = "<html><head><title>T</title></head><body><nav><a>Menu</a></nav><div class='ad'>Buy</div><article><h1>Head %d</h1><p><b>bold &amp;\n text<br><p>next</article><footer>F</footer>"
    plain = "<div class=top>Site</div><div id='cookie-notice'>OK?</div><div><h2>Head %d</h2>one %d<ul><li>item %d<li>more %d</ul></div><form>Mail</form><div class='comments'><p>nice</p></div>"
    rows = [(n, f"http://a.example/{n}", marked % n) for n in range(3)] + [(10 + n, f"https://b.example/{n}", plain % ((n,) * 4)) for n in range(3)]
    rows += [(20, None, None), (21, "no host", ""), (22, "http://a.example/x", "<p>unclosed <b"), (22, "http://a.example/x", "<p>unclosed <b")]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    texts = {row["page_id"]: row["text"] for row in found}
    assert len(found) == len(rows) and all(row["n_chars"] == len(row["text"]) for row in found)
    assert [texts[n] for n in range(3)] == [f"Head {n}\nbold & text\nnext" for n in range(3)]
    assert [texts[10 + n] for n in range(3)] == [f"Head {n}\none {n}\nitem {n}\nmore {n}" for n in range(3)]
    assert texts[20] == texts[21] == ""


def test_numbers_and_dates_in_usual_groupings_are_replaced():
    """All numbers here are made up."""
    values = ["+14155550123", "4155550123", "+1 415 5550123", "06 12 34 56 78", "+33 1 23 45 67 89", "0171/1234567", "612 34 56 78", "4111 1111 1111 1111", "3/4/2021", "2021-3-4"]
    for value in values:
        new, count = pseudonyms.pseudonymise(f"see {value}.", b"test")
        assert count == 1 and not set(re.findall(r"\d{4,}", value)) & set(re.findall(r"\d{4,}", new)), value
        if "2021" not in value:
            assert re.sub(r"\d", "9", new) == re.sub(r"\d", "9", f"see {value}."), value
    grouped, plain = (pseudonyms.pseudonymise(value, b"test")[0] for value in ("(415) 555-0123", "4155550123"))
    assert re.sub(r"\D", "", grouped) == plain
    assert pseudonyms.pseudonymise("1, 2, 3 and 3.14159265358", b"test")[1] == 0


def test_leaks_in_many_items_are_searched_in_blocks(spark, tmp_path, monkeypatch):
    """Made-up items that all hold one passage: their ids alone fill several blocks."""
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 20)
    passage = "one two three four five six seven eight nine ten"
    items = spark.createDataFrame([(f"i{n:02d}", passage) for n in range(45)], "item_id string, text string")
    documents = spark.createDataFrame([(1, f"so {passage} go"), (2, "clean")], "doc_id bigint, text string")
    found = {row["id"]: row for row in decontamination.find_leaks(documents, items).collect()}
    assert found[1]["items"] == [f"i{n:02d}" for n in range(45)] and found[2]["items"] == []


def test_numbers_that_name_nobody_stay():
    for text in ("a population of 783456123", "ISBN 978-3-16-148410-0", "9783161484100", "ISBN 81-7525-766-0", "978-81-7525-766-5", "order 4111111111111112"):
        assert pseudonyms.pseudonymise(f"see {text}.", b"test") == (f"see {text}.", 0), text
    assert pseudonyms.pseudonymise("móvil: 612345678", b"test")[1] == 1


def test_digits_of_other_scripts_are_read():
    """The number is made up."""
    arabic = "".join(chr(0x660 + int(char)) if char.isdigit() else char for char in "+1 415 555 0123")
    new, count = pseudonyms.pseudonymise(f"٣ {arabic} x", b"test")
    latin = pseudonyms.pseudonymise("+1 415 555 0123", b"test")[0]
    assert count == 1 and new[0] == "٣" and not re.search("[0-9]", new)
    assert "".join(str(int(char)) if char.isdigit() else char for char in new[2:-2]) == latin


def test_keys_of_services_are_replaced():
    """Every key is made up: the start that names a service, and letters and digits in turn."""
    rest = "a1B2c3D4e5F6g7H8i9J0" * 20
    jwt = f"eyJ{rest[:20]}.eyJ{rest[:300]}.{rest[:43]}"
    for value in ("AKIA" + rest[:16].upper(), "ghp_" + rest[:36], "AIza" + rest[:35], "xoxb-" + rest[:24], "sk_live_" + rest[:24], "sk-" + rest[:48], jwt):
        new, count = pseudonyms.pseudonymise(f"key={value};", b"test")
        assert count == 1 and len(new) == len(value) + 5 and value[-10:] not in new and value[:3] in new, value
    assert pseudonyms.pseudonymise("the sk-learn package has 2 parts", b"test")[1] == 0


def test_repeated_and_unnamed_rows_keep_one_copy(spark, tmp_path):
    """Made-up rows: one delivered three times, and near copies and a benchmark passage without an id."""
    text = " ".join(f"w{n}" for n in range(60))
    passage = " ".join(f"item{n}" for n in range(12))
    other = " ".join(f"x{n}" for n in range(60))
    rows = [(1, text)] * 3 + [(None, text + " more"), (None, other), (None, other + " end"), (2, passage + " a"), (None, "it says " + passage)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = near_duplicates.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    found = [(row["doc_id"], row["text"].split()[0]) for row in kept.collect()]
    assert sorted(found, key=str) == [(1, "w0"), (2, "item0"), (None, "it"), (None, "x0")]
    spark.createDataFrame([("b", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = decontamination.drop_leaks(spark, docs, str(tmp_path)).collect()
    assert len(clean) == 6 and not any("item1" in row["text"] for row in clean)


def test_notices_are_boilerplate_on_hosts_of_any_size(spark):
    """Made-up pages: 30 of a host's 8,000 hold little but the same notice."""
    notice = " ".join(f"notice{n}" for n in range(30))
    own = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(25)), lambda at: F.concat(F.lit("own"), F.col("id"), F.lit("x"), at)), " ")
    rows = spark.range(8000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 30, notice).otherwise(own).alias("text"), F.lit("host").alias("source"))
    assert {row["doc_id"] for row in quality.judge(rows).where("not kept").select("doc_id").collect()} == set(range(30))


def test_documents_are_packed_by_tokens(spark, small_dir, documents):
    expected = Counter((row["doc_id"], row["n_tokens"]) for row in token_counts.document_token_counts(spark, small_dir).collect())
    for packed in (packing.pack_documents(spark, small_dir), packing.pack_stage(spark, documents, small_dir)):
        assert Counter((row["doc_id"], row["n_tokens"]) for row in packed.collect()) == expected


def test_documents_are_written_to_their_shards(spark, small_dir, documents, monkeypatch):
    written = []
    write = sharding.write_shards
    monkeypatch.setattr(sharding, "write_shards", lambda placed, path: (write(placed, path), written.append(path)))
    found = {row["doc_id"]: (row["n_bytes"], row["shard"]) for row in sharding.document_shards(spark, small_dir, 4).collect()}
    stored = spark.read.parquet(written[0]).collect()
    assert {row["doc_id"]: row["text"] or "" for row in stored} == texts_of(documents)
    assert {row["doc_id"]: (len((row["text"] or "").encode()), row["shard"]) for row in stored} == found


def test_texts_of_languages_not_learned_are_not_accepted(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/../sf0.01/documents.parquet").where(F.length("text") > 500)
    dictionaries = language_id.learn_dictionaries(rows.where(~language_id.held_out() & (F.col("lang") != "de")))
    found = language_id.identify_language(rows.where(language_id.held_out()), dictionaries).groupBy(F.col("lang") == "de").agg(F.avg(F.col("lang_accepted").cast("int")))
    accepted = dict(map(tuple, found.collect()))
    assert accepted[False] > 0.95 and accepted[True] < 0.2


def page_texts(spark, pages):
    rows = [(n, f"http://{host}.example/{n}", page) for n, (host, page) in enumerate(pages)]
    return {row["page_id"]: row["text"] for row in html_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}


def test_blocks_that_a_host_has_in_one_place_are_left_out_of_articles(spark):
    """Made-up pages: every article holds a notice and a box about its author; some are copies of one page.

    On the third host only some pages have these blocks, so they are part of the articles.
    """
    page = "<article><h1>Head %d</h1><p>Sale ends soon</p><p>own %d</p><div>Jo writes here</div></article>"
    copy = "<article><h1>Same</h1><p>copied</p></article>"
    texts = page_texts(spark, [("a", page % (n, n)) for n in range(8)] + [("b", copy)] * 8 + [("c", page % (n, n) if n < 25 else f"<article><p>other {n}</p></article>") for n in range(100)])
    assert [texts[n] for n in range(8)] == [f"Head {n}\nown {n}" for n in range(8)]
    assert [texts[n] for n in range(8, 16)] == ["Same\ncopied"] * 8
    assert [texts[16 + n] for n in range(100)] == [f"Head {n}\nSale ends soon\nown {n}\nJo writes here" if n < 25 else f"other {n}" for n in range(100)]


def test_articles_in_elements_named_like_page_parts_are_kept(spark):
    """Made-up pages whose article stands in a body, div or form with a misleading name, and a host of one page."""
    text = "<h1>Head %d</h1><p>first %d</p><p>second %d</p>"
    around = ["<body class='has-sidebar'><nav>Menu</nav>%s<div class='ad'>Buy</div></body>", "<body><div class='content no-sidebar'>%s</div><footer>F</footer></body>", "<body><form><article>%s</article></form></body>"]
    pages = [(f"h{kind}", of % (text % (n, n, n))) for kind, of in enumerate(around) for n in range(4)]
    texts = page_texts(spark, [*pages, ("one", "<div><h1>Headline</h1><p>first</p><p>second</p><div>last</div></div>")])
    assert [texts[n] for n in range(12)] == [f"Head {n % 4}\nfirst {n % 4}\nsecond {n % 4}" for n in range(12)]
    assert texts[12] == "Headline\nfirst\nsecond\nlast"


def test_broken_and_deeply_nested_pages(spark, no_rows):
    """Made-up pages: thousands of nested elements, a megabyte of unclosed quotes, and a megabyte of unclosed tags."""
    deep = "<article>" + "<div>" * 5000 + "<p>deep</p>" + "</div>" * 5000 + "<p>after</p></article><p>outside</p>"
    start = time.monotonic()
    texts = page_texts(spark, [("a", deep), ("b", "<p>first</p>" + "<a b='" * 170_001), ("c", "<p>first</p>" + "<a " * 300_000), ("d", "<p>first</p>" + '<i x="1>word ' * 80_001)])
    assert time.monotonic() - start < 60
    assert texts[0] == "deep\nafter" and texts[1] == texts[2] == "first" and texts[3].startswith("first\nword")
    assert html_text.extract_text(no_rows.selectExpr("doc_id page_id", "text url", "text html")).count() == 0
