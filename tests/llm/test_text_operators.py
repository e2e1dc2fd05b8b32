"""Text operators against brute force, on small tables made up for the tests."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from silverline.llm import knn, langid, lines, main_text, packing, repeats, sharding, simhash, templates, toxicity
from silverline.llm.edits import edit_distance
from silverline.llm.jobs import PIECE_VOCABULARY, WORD_TOKENIZER, tokenizer_file

WORDS = "the river runs past old stones while quiet birds watch from tall green trees near town".split()


def made_up_texts(count: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(rng.randrange(5, 60))) for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copies, near copies, nulls, blanks, a very long one, and columns with clashing names."""
    texts = made_up_texts(60)
    texts += texts[:5] + [t + " more" for t in texts[5:10]] + [None, "", "  \n\t ", "One", texts[0] * 400]
    rows = [(k, t, "en", k % 3, 0.5) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, component long, score double").repartition(5)


def test_near_duplicates_match_brute_force(docs):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {}
    for doc_id, text in docs.select("doc_id", "text").collect():
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[doc_id]["fingerprint"] % 2**64 == prints[doc_id]
    for doc_id in prints:
        reached, queue = {doc_id}, [doc_id]
        while queue:
            at = queue.pop()
            near = {d for d in prints if (prints[d] ^ prints[at]).bit_count() <= 4} - reached
            reached |= near
            queue += near
        assert found[doc_id]["component_id"] == min(reached)


def test_signature_masks_miss_no_link():
    rng = random.Random(2)
    for rows in (10, 1 << 26, 1 << 33):
        masks = simhash.variant_masks(4, rows)
        for _ in range(300):
            difference = sum(1 << b for b in rng.sample(range(64), 4))
            assert any(difference & mask == 0 for mask in masks)


def parted(nodes, links):
    """The parts that links leave of a set of nodes."""
    parts = {n: {n} for n in nodes}
    for a, b in links:
        if parts[a] is not parts[b]:
            small, large = sorted((parts[a], parts[b]), key=len)
            large |= small
            parts |= dict.fromkeys(small, large)
    return {frozenset(part) for part in parts.values()}


def edited_lines():
    rng = random.Random(3)
    base = ["".join(rng.choice("abc ") for _ in range(rng.randrange(22, 40))) for _ in range(15)]
    for b in base * 5:
        chars = list(b)
        for _ in range(rng.randrange(4)):
            chars[rng.randrange(len(chars))] = rng.choice(["", "x", "yz"])
        yield "".join(chars)


def numbered_lines():
    return (f"This is copy number {k:03} of one and the same line" for k in range(1000))


def reworded_lines():
    """Copies of a line, each with other words replaced, so that most are far apart and some are near."""
    rng = random.Random(4)
    words = made_up_texts(1, 5)[0].split() * 3
    for _ in range(300):
        copy = list(words)
        for _ in range(rng.randrange(1, 3)):
            copy[rng.randrange(8)] += rng.choice(["s", "ed", "ing"])
        yield " ".join(copy)


def test_edit_distance_of_all_pairs(spark):
    rng = random.Random(6)
    texts = ["", "a", "é😀", "ab" * 40] + ["".join(rng.choice("ab😀") for _ in range(rng.randrange(12))) for _ in range(60)]
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    pairs = table.toDF("a").crossJoin(table.toDF("b"))
    for most in (0, 2, 4):
        wrong = pairs.where(edit_distance(F.col("a"), F.col("b"), most) != F.least(F.levenshtein("a", "b"), F.lit(most + 1)))
        assert wrong.collect() == []


@pytest.mark.parametrize("made", [edited_lines, numbered_lines, reworded_lines])
def test_near_lines_match_brute_force(spark, made):
    table = spark.createDataFrame([(m,) for m in sorted(set(made()))], "line string").repartition(4)
    ids = dict(table.select("line", F.xxhash64("line")).collect())
    pairs = table.alias("p").join(table.alias("q"), F.expr("p.line < q.line and levenshtein(p.line, q.line, 2) >= 0")).select("p.line", "q.line")
    want = {tuple(sorted((ids[a], ids[b]))) for a, b in pairs.collect()}
    found = {tuple(r) for r in lines.near_lines(table.union(table.limit(3))).collect()}
    assert found and found <= want
    assert parted(ids.values(), found) == parted(ids.values(), want)
    assert len(found) <= 12 * len(ids)


def test_repeated_lines_keep_the_first(spark):
    long_a, long_b = "a line that is long enough to count", "another line that is long enough"
    rows = [(2, f"{long_a}!\nshort\n{long_b}"), (1, f"{long_a}\n{long_a}\nshort"), (3, None), (4, ""), (5, long_b)]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lines", F.lit(7))
    kept = {r["doc_id"]: r["text"] for r in lines.without_repeated_lines(table).collect()}
    assert kept == {1: f"{long_a}\nshort", 2: long_b, 3: None, 4: "", 5: ""}
    assert lines.without_repeated_lines(table).columns == table.columns


def test_short_lines_repeat_exact_copies_only(spark):
    rows = [(1, "Read more\n\nPage 1\n  "), (2, "Read more\n\nPage 2\n  "), (3, "Page 1\nRead more\nPage 3")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in lines.without_repeated_lines(table).collect()}
    assert kept == {1: "Read more\n\nPage 1\n  ", 2: "\nPage 2\n  ", 3: "Page 3"}


def test_repeated_passages_match_brute_force(docs):
    found = {r["doc_id"]: r for r in repeats.repeated_passages(docs).collect()}
    seen = set()
    for doc_id, text in docs.select("doc_id", "text").orderBy("doc_id").collect():
        data = (text or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for k, window in enumerate(windows):
            if window in seen:
                gone[k : k + 50] = True
        seen.update(windows)
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        runs = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        row = found[doc_id]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(data), gone.sum(), runs)
        assert row["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_merged_transforms_match_brute_force():
    rng = random.Random(3)
    # Random letters made up for the test.
    strings = [text.encode() for text in made_up_texts(40, seed=2)] + ["".join(chr(rng.randrange(32, 1500)) for _ in range(40_000)).encode()]
    strings += [b"ab" * 60, strings[3][7:90], strings[-1][500:620] + b"!", strings[-1][501:560], b"ab" * 40, strings[5]]
    docs = np.array([rng.randrange(30) for _ in strings])
    symbols, order = repeats.transform(strings[:2])
    joined = b"\0".join(bytes(c + 1 for c in s) for s in strings[:2]) + b"\0"
    assert symbols.tolist() == [int.from_bytes((joined[-5:] + joined)[k : k + 5]) for k in order]
    least = {}
    windows = [[s[k : k + 50] for k in range(len(s) - 49)] for s in strings]
    for doc, found in zip(docs, windows):
        for window in found:
            least[window] = min(doc, least.get(window, doc))
    expected = [[k for k, window in enumerate(found) if least[window] < doc] for doc, found in zip(docs, windows)]
    assert [found.tolist() for found in repeats.repeated_windows(strings, docs)] == expected
    assert sum(map(len, expected)) > 50


def test_frequent_phrases_are_not_merged_in_one_task(spark, monkeypatch):
    limit, solve = 3000, repeats._solve

    def bounded(batches):
        for batch in batches:
            assert batch.groupby("seed")["stretch"].agg(lambda s: s.map(len).sum()).max() <= limit
            yield from solve(iter([batch]))

    phrase = "all rights to this text are reserved by us"
    texts = [f"{a} {phrase} {b}" for a, b in zip(made_up_texts(120, seed=9), made_up_texts(120, seed=10))]
    texts += [t[20:] for t in texts[:30]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    columns = ["doc_id", "n_removed", "n_spans", "kept_sha256"]
    merged = sorted(repeats.repeated_passages(table).select(columns).collect())
    monkeypatch.setattr(repeats, "MERGED_SYMBOLS", limit)
    monkeypatch.setattr(repeats, "_solve", bounded)
    assert sorted(repeats.repeated_passages(table).select(columns).collect()) == merged
    assert sum(r["n_removed"] > 0 for r in merged) >= 30


def test_top_inner_products_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [[float(x) for x in rng.normal(size=6)] for _ in range(150)]
    vectors += [vectors[0]] * 20 + [None, [1.0, None], [float("nan")] * 6, [float("inf")] * 6]
    table = knn.whole_numbers(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"))
    found = {}
    for r in knn.top_inner_products(table, table.where("vec_id % 10 = 0"), pivots=8).orderBy("rank").collect():
        found.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    whole = {k: np.floor(np.array(v) * 256).astype(int) for k, v in enumerate(vectors[:170])}
    for query in range(0, 170, 10):
        scores = sorted((-int(whole[query] @ v), k) for k, v in whole.items() if k != query)[:5]
        assert found[query] == [(-s, k) for s, k in scores]
    assert knn.top_inner_products(table.limit(0), table, pivots=8).count() == 0


def test_packed_documents_round_trip(docs):
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    rows = packing.pack_documents(docs, tokenizer_file(WORD_TOKENIZER)).toPandas()
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = rows[rows["doc_id"] == doc_id].sort_values("start")
        assert pieces["length"].sum() == len(ids) and (pieces["doc_tokens"] == len(ids)).all()
        assert [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(pieces["start"], pieces["length"])] == pieces["ids_crc32"].tolist()
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= packing.SEQUENCE_TOKENS


def test_words_are_tokenised_as_in_their_text():
    texts = ["It's ok, don't!  a|b x-y", "straße Ångström ÿ ß É", "日本語 12,5 --- (a) \x1cq\x85z\xa0y", "", None]
    tokenizer = packing.WordTokenizer(tokenizer_file(WORD_TOKENIZER))
    for text, ids in zip(texts, tokenizer.encode(texts)):
        assert ids.tolist() == tokenizer.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_bins_keep_every_limit():
    rng = np.random.default_rng(5)
    demands = rng.uniform(0.01, 1, size=(300, 3))
    bins = packing.fill_bins(demands)
    assert max(demands[bins == b].sum(axis=0).max() for b in set(bins)) <= 1 + 1e-6


def test_shards_are_even_and_gapless(spark, tmp_path):
    rows = [(k, "x" * (k % 97)) for k in range(3000)] + [(3000, None)]
    placed = sharding.sharded_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, str(tmp_path / "map")).toPandas()
    assert len(placed) == len(rows)
    loads = placed.groupby("shard")["size"].sum()
    assert loads.max() - loads.min() <= 0.01 * loads.mean()
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["position"]) == list(range(len(shard)))


def test_next_slot_map_moves_only_what_it_must():
    sizes = [(k, 100 + k % 7, 1) for k in range(400)]
    first = sharding.first_slot_map(sizes, 4)
    grown = sharding.next_slot_map(first, sizes, 5)
    moved = [(a[2], b[2]) for a, b in zip(first, grown) if a[2] != b[2]]
    assert grown[0][0] == 2 and {to for _, to in moved} == {4} and len(moved) <= 400 / 5 + 4


def test_languages_are_told_apart(spark):
    english = "the people of this town have been there for a long time and they like it".split()
    german = "die leute in dieser stadt sind schon seit langer zeit da und es gefällt ihnen".split()
    rng = random.Random(6)
    rows = [(k, " ".join(rng.choices((english, german)[k % 2], k=12)), ("en", "de")[k % 2]) for k in range(200)]
    rows += [(200, None, "en"), (201, "12 % !!", "de"), (202, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = langid.fit_languages(table, tokenizer_file(PIECE_VOCABULARY))
    found = {r["doc_id"]: r for r in langid.predict_language(table, model).collect()}
    assert all(found[k]["lang_pred"] == lang for k, _, lang in rows[:200])
    assert all(found[k]["lang_pred"] == langid.UNDETERMINED and found[k]["score"] == 0 for k in (200, 201, 202))


def test_lattice_sums_all_segmentations():
    pieces = ["▁", "▁a", "a", "ab", "b", "▁ab"]
    chances = np.array([[0.3], [0.2], [0.1], [0.15], [0.05], [0.2], [langid.UNKNOWN]])
    (score,) = langid.Lattice(pieces).word_scores(["ab"], chances)[:, 0]
    assert np.isclose(np.exp(score), 0.2 + 0.2 * 0.05 + 0.3 * 0.15 + 0.3 * 0.1 * 0.05)


def test_toxicity_reads_the_clause(spark):
    # Insults made up for the test, one of them in no list.
    rng = random.Random(7)
    rows = [(k, " ".join(rng.choices(WORDS, k=20)) + (" you grumblefink again" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(400)]
    table = spark.createDataFrame(rows + [(400, None, 0), (401, "", None)], "doc_id long, text string, toxic int")
    grammar = toxicity.fit_toxicity(table)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(table, grammar).collect()}
    assert all((scores[k] >= 0.5) == bool(toxic) for k, _, toxic in rows) and scores[400] < 0.5 and scores[401] < 0.5
    symbols = toxicity.Symbols({})
    kinds = {text: dict(zip(toxicity.CLAUSES, toxicity.clause_counts(text, symbols))) for text in ("You idiot.", "He is not an idiot.", "She said idiot.", "I will hurt you.")}
    assert kinds["You idiot."]["I"] and kinds["He is not an idiot."]["D"] and kinds["She said idiot."]["Q"] and kinds["I will hurt you."]["H"]


def test_leaks_are_found_with_changed_values(spark):
    # Questions made up for the test; the third changes one name only half the time.
    item = "Then Tom has 3 apples and then Tom buys 5 more apples at the store for 2 dollars each."
    texts = {1: f"Well. {item} Ok.", 2: item.replace("Tom", "Ann").replace("3", "8"), 3: "Nothing to see here at all, only trees and rivers.", 4: None, 5: ""}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("window", F.lit(1))
    items = spark.createDataFrame([(7, item), (8, None), (9, "Too short")], "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in templates.benchmark_leaks(table, items).collect()) == [(1, 7), (2, 7)]


def test_leaks_are_found_when_sentences_start_with_the_name(spark):
    # Questions made up for the test; the last one has the same words but no consistent names and numbers.
    item = "Tom has 5 apples. Tom buys 7 more apples. How many apples does Tom have?"
    texts = [item, item.replace("Tom", "Ann"), item.lower(), "Ann has 5 apples. Bob buys 7 more apples. How many apples does Eve have?"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert sorted(r["doc_id"] for r in templates.benchmark_leaks(table, items).collect()) == [0, 1, 2]


def test_leaks_are_found_beside_their_variants(spark):
    # A worksheet made up for the test: one question with several sets of values.
    item = "Then Tom has 3 apples and then Tom buys 5 more apples at the store for 2 dollars each."
    other = item.replace("Tom", "Ann").replace("3", "8").replace("5", "9")
    longer = other.replace("at the store", "at the very old store")
    texts = [(1, f"{item} {other}"), (2, f"{other} Some words between them. {item}"), (None, f"{item} {other} {longer}"), (3, "Only trees.")]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = {r["doc_id"]: r["share"] for r in templates.benchmark_leaks(table, items).collect()}
    assert found == {1: 1.0, 2: 1.0, None: 1.0}


def test_leaks_made_mostly_of_numbers(spark):
    # A question made up for the test.
    item = "Compute 12 + 15 + 18 + 21 + 24 and 30."
    texts = [f"Now. {item} Ok.", item.replace("18", "19"), "12 15 18", "1, 2, 3, 4, 5, 6, 7, 8 and 9 in a row"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [r["doc_id"] for r in templates.benchmark_leaks(table, items).collect()] == [0]


def test_windows_of_texts_taken_together():
    # Texts made up for the test; a name or a run of numbers must not go on in the next text.
    texts = ["Then we met Ann", "Lee has 3, 4 and 5 apples", None, "", "1 2 3 4", "5 6 7 8 9 Tom", "the old river runs past 10 stones of Ann Lee"]
    texts += made_up_texts(20, seed=5)
    together = templates.template_windows(texts, templates._Codes())
    alone = [(k, *w) for k, text in enumerate(texts) for _, *w in templates.template_windows([text], templates._Codes())]
    assert sorted(together) == sorted(alone)
    assert {w[0] for w in together} >= {1, 5, 6}


def test_short_texts_fill_their_sequences(spark):
    table = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("ok fine").alias("text"))
    used = packing.pack_documents(table, tokenizer_file(WORD_TOKENIZER)).groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    assert sum(r["n"] for r in used) > 0.7 * packing.SEQUENCE_TOKENS * len(used)


def test_null_query_vector_with_few_others(spark):
    table = spark.createDataFrame([(k, [0, 0] if k == 0 else [k, 1]) for k in range(4)], "vec_id long, vector array<long>")
    found = knn.top_inner_products(table, table.where("vec_id = 0"))
    assert sorted((r["rank"], r["vec_id"], r["score"]) for r in found.collect()) == [(1, 1, 0), (2, 2, 0), (3, 3, 0)]


def test_short_article_blocks_stay():
    # Pages made up for the test.
    links = "".join(f"<li><a href='/{k}'>Item {k}</a></li>" for k in range(4))
    story = "<p>" + "The river runs past old stones. " * 6 + "</p>"
    assert main_text.main_text(f"<nav><a>Home</a></nav><article>{story}<ul>{links}</ul></article>").endswith("Item 0\n\nItem 1\n\nItem 2\n\nItem 3")
    short = "<h1>Short heading</h1><p>Only five words are here.</p>"
    assert main_text.main_text(f"<ul><li><a href='/'>Home</a></ul>{short}") == "Short heading\n\nOnly five words are here."
    advert = f"<div class='{'wide ' * 200}advert'>Buy now.</div>"
    assert main_text.main_text(f"{short}{advert}{story}").startswith("Short heading\n\nOnly five words are here.\n\nThe river")


def test_main_text_leaves_out_everything_else(spark):
    # A page made up for the test.
    page = """<html><head><title>T</title></head><body class="has-sidebar"><header><h1>Site</h1></header>
    <div id="cookie-notice">We use cookies to make this site better for all of our readers.</div><nav><a href="/a">Home</a></nav>
    <article><header><h1>Head &amp; line</h1></header><p>First <b>bold</b>&nbsp;part<br>goes on.<p>Second.</p><script>"</p>"</script>
    <div class="ad">Buy things now, they are good and cheap.</div></article>
    <section class="comments"><article><p>I am a reader and I have a lot of things to say here.</p></article></section><footer>End</footer></body></html>"""
    table = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in main_text.extract_main_text(table).collect()}
    text = "Head & line\n\nFirst bold part goes on.\n\nSecond."
    assert found == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}


def test_main_text_is_found_in_wrappers():
    # Pages made up for the test.
    story = "<p>" + "The river runs past old stones while quiet birds watch from tall trees. " * 4 + "</p>"
    text = main_text.main_text(f"<body>{story}</body>")
    assert text.startswith("The river")
    login = "<form><p>Please enter your name and your secret word here to go on.</p></form>"
    for page in (
        f"<form id='form1'><nav><a href='/'>Home</a></nav><div>{story}</div></form>",
        f"<div class='has-sidebar'>{story}</div>",
        f"<div class='login'><article>{story}</article></div>",
        f"<aside><main>{story}</main></aside>",
        f"{story}{login}",
        f"{story}<div class='related'><article><p>Another story that you may like to read as well.</p></article></div>",
    ):
        assert main_text.main_text(page) == text, page
    for part in ("class='comments'", "class='ad'", "hidden"):
        assert main_text.main_text(f"<div {part}><form><article>{story}</article></form></div>") == ""


def test_large_ids_stay_exact_beside_null_ones(spark):
    texts, ids = made_up_texts(3, seed=12), [2**60 + 1, None, 2**60 + 3]
    table = spark.createDataFrame(list(zip(ids, texts, [2**60 + 5, None, None])), "doc_id long, text string, bytes long").coalesce(1)
    model = langid.fit_languages(table.withColumn("lang", F.lit("en")), tokenizer_file(PIECE_VOCABULARY))
    for found in (
        simhash.fingerprints(table),
        repeats.repeated_passages(table),
        langid.predict_language(table, model),
        packing.pack_documents(table, tokenizer_file(WORD_TOKENIZER)),
        toxicity.score_toxicity(table, toxicity.ToxicityGrammar()),
        main_text.extract_main_text(table.withColumn("url", F.lit("")), "doc_id", "url", "text").withColumnRenamed("page_id", "doc_id"),
    ):
        assert {r["doc_id"] for r in found.collect()} == set(ids)
    kept = langid.predict_language(table, model, keep_columns=True)
    assert kept.columns == [*table.columns, "lang_pred", "score"] and {r["bytes"] for r in kept.collect()} == {2**60 + 5, None}


def test_operators_take_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    model = langid.fit_languages(empty, tokenizer_file(PIECE_VOCABULARY))
    for found in (
        simhash.near_duplicates(empty),
        lines.repeated_lines(empty),
        repeats.repeated_passages(empty),
        langid.predict_language(empty, model),
        packing.pack_documents(empty, tokenizer_file(WORD_TOKENIZER)),
        templates.benchmark_leaks(empty, items),
        toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty)),
    ):
        assert found.count() == 0


def test_pipeline_runs_whole(spark):
    import corpus_pipeline

    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    packed = corpus_pipeline.run(spark, base)
    assert 0.8 * docs.count() < packed.select("doc_id").distinct().count() < docs.count()


def test_pipeline_tells_documents_without_ids_apart(spark, tmp_path):
    import corpus_pipeline

    # Texts and the benchmark item are made up for the test.
    first, second, item = made_up_texts(3, seed=8)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    line = "a line that is long enough to repeat"
    rows = [(None, f"{first}\n{line}"), (None, f"{line}\n{second}"), (None, item), (5, line)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    cut = corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path))
    assert sorted(r["text"] for r in cut.collect()) == sorted([first, second, item, line])
    twice = docs.unionByName(docs.where("doc_id is null"))
    heads = corpus_pipeline.drop_near_duplicates(spark, twice, str(tmp_path))
    assert sorted(r["text"] for r in heads.collect()) == sorted(text for _, text in rows)
    clean = corpus_pipeline.drop_leaks(spark, docs, str(tmp_path))
    assert sorted(r["text"] for r in clean.collect()) == sorted(text for _, text in rows if text != item)
