"""Text operators against brute force, library results and exact round trips, on small made-up rows."""

import os
import random
import re
import time
import zipfile
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from corpus_pipeline import keep_first_copies
from revlens.llm import language_model, pieces, secrets, token_files, web_archives
from revlens.llm.contamination import find_benchmark_text
from revlens.llm.language_model import score_texts
from revlens.llm.near_duplicates import near_duplicate_groups
from revlens.llm.neighbours import nearest_neighbours
from revlens.llm.quality import fit_quality, text_statistics
from revlens.llm.sharding import shard_by_bytes
from revlens.llm.storage import open_storage

DOCS = "doc_id long, text string, found string, size string"  # the last two clash with names used inside
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
WORDS = ["apple", "Été", "stone", "river", "x1", "the", "of", "漢字", "blue"]


def made_up_texts(seed=3, count=60):
    """Random word sequences with nulls, empty and blank texts, copies and one long text."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 60))) for _ in range(count)]
    return [*texts, None, "", " \n ", texts[0], texts[0], texts[1] + " end", "  two  spaces\tand\nlines ", " ".join(texts * 3)]


def docs_of(spark, texts):
    return spark.createDataFrame([(i, text, "f", "s") for i, text in enumerate(texts)], DOCS)


def test_benchmark_text_equals_brute_force(spark):
    texts = made_up_texts()
    long_item = " ".join(texts[2].split()[:9] + texts[3].split()[:20])
    items = [("a", long_item), ("b", "the, RIVER"), ("c", None), ("d", long_item), (None, "x1 x1")]
    texts += [f"{long_item} and {long_item}", long_item.upper()]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block_bytes in (1 << 20, 10):  # in one search, and in one per item
        found = find_benchmark_text(docs_of(spark, texts), benchmark, "result", block_bytes=block_bytes)
        for row in found.collect():
            own = word.findall((row.text or "").translate(LOWER))
            hit, names = set(), set()
            for name, text in items:
                item = word.findall((text or "").translate(LOWER))
                for at in range(max(1, len(item) - 12) if item else 0):
                    window = item[at : at + 13]
                    for start in range(len(own) - len(window) + 1):
                        if own[start : start + len(window)] == window:
                            hit.update(range(start, start + len(window)))
                            names.add(name)
            assert (row.result.n_words, row.result.n_hit, row.result.items) == (len(own), len(hit), sorted(names - {None}))
            assert sum(len(word.findall(row.text[s.start : s.end].translate(LOWER))) for s in row.result.spans) == len(hit)
    assert find_benchmark_text(docs_of(spark, texts[:3]), benchmark.limit(0)).where("contamination.n_hit > 0").isEmpty()


def test_near_duplicate_groups_equal_brute_force(spark):
    rng = random.Random(1)
    base = [f"w{rng.randint(0, 999)}" for _ in range(400)]
    texts = made_up_texts()
    for n in range(30):  # a chain of texts, each with one more word changed
        base[n * 13] = f"new{n}"
        texts.append(" ".join(base))
    rows = near_duplicate_groups(docs_of(spark, texts), shingle=3, max_bits=2).collect()
    prints = {}
    for i, text in enumerate(texts):
        words = [w for w in re.split("[\x20\x09-\x0d]+", (text or "").translate(LOWER)) if w]
        hashes = [xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for i, a in prints.items():
            group[i] = min(group[j] for j, b in prints.items() if (a ^ b).bit_count() <= 2)
    assert {r.doc_id: (r.fp % (1 << 64), r.component_id) for r in rows} == {i: (prints[i], group[i]) for i in prints}
    assert near_duplicate_groups(docs_of(spark, texts).limit(0), 3, 2).isEmpty()


def test_one_row_of_every_group_is_kept_whatever_its_id(spark):
    a, b, c = (" ".join(random.Random(seed).choices(WORDS, k=50)) for seed in (1, 2, 3))
    rows = [(2, a), (1, a), (1, a), (None, a), (1, b), (None, c), (None, c)]
    kept = keep_first_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (1, b), (None, c)], key=str)


def test_secrets_and_redaction(spark):
    # Made-up credentials; the digest and the UUID are not secrets.
    token = "q7Zx9Kp2Vb8Lm4Rt6Yw1Nc3Hd5Gf0Js"
    digest = "0123456789ABCDEF0123456789ABCDEF"
    texts = [f'é password = "hunter22" {token}', f"{digest} 123e4567-e89b-12d3-a456-426614174000", "AKIA" + "A1" * 8, None, "", "token: abc"]
    found = docs_of(spark, texts).withColumn("spans", secrets.secret_spans(F.col("text")))
    rows = found.withColumn("clean", secrets.redact(F.col("text"), F.col("spans"))).orderBy("doc_id").collect()
    assert [[s.kind for s in r.spans] for r in rows] == [["assign", "random"], [], ["access"], [], [], []]
    assert rows[0].clean == 'é [secret]" [secret]' and [r.clean for r in rows[3:]] == [None, "", "token: abc"]


def test_random_strings_are_found_beside_ordinary_words(spark):
    rng = random.Random(8)  # all keys are made up for the test
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    around = [("production_database_access_key=", ""), ("/download/documents/private/", "/index"), ("customer-records-archive_", ""), ("", "")]
    keys = ["".join(rng.choices(letters + extra, k=k)) for extra in ("", "+/") for k in (24, 40) for _ in range(50)]
    keys = [f"x7{key[2:-2]}Q9" for key in keys]
    texts = [f"see {before}{key}{after} now" for before, after in around for key in keys]
    plain = ["/download/documents/private/index/customer-records-archive", "/files/123e4567-e89b-12d3-a456-426614174000/download/documents"]
    rows = docs_of(spark, texts + plain).select("doc_id", "text", secrets.secret_spans(F.col("text")).alias("spans")).orderBy("doc_id").collect()
    found = [[r.text[s.start : s.end] for s in r.spans] for r in rows]
    assert sum(spans == [key] for spans, key in zip(found, keys * len(around), strict=False)) >= 0.97 * len(texts)
    assert found[len(texts) :] == [[], []]


def test_shards_are_contiguous_and_balanced(spark):
    texts = made_up_texts(count=300)
    rows = shard_by_bytes(docs_of(spark, texts).repartition(5), 4).orderBy("doc_id").collect()
    assert [r.size for r in rows] == [len((t or "").encode()) + 1 for t in texts]
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    for shard in range(4):
        own = [r for r in rows if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - sum(r.size for r in rows) / 4) <= max(r.size for r in rows)
    assert shard_by_bytes(docs_of(spark, texts).limit(0), 4).isEmpty()


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(5)
    good = [" ".join(rng.choices(WORDS, k=50)) + "." for _ in range(150)]
    bad = [" ".join(w + "###" for w in rng.choices(WORDS, k=50)) for _ in range(150)]
    rows = [(t, label) for label, texts in ((1, good), (0, bad)) for t in texts]
    learned = spark.createDataFrame(rows[::2] + [("odd", None)], "text string, label int")
    model = fit_quality(learned.withColumn("stats", text_statistics(F.col("text"))))
    scores = spark.createDataFrame([*rows[1::2], (None, None), ("", None)], "text string, label int").select("label", model.score(F.col("text")).alias("p"))
    assert all(0 <= r.p <= 1 and (r.label is None or (r.p > 0.5) == r.label) for r in scores.collect())
    undecided = fit_quality(spark.createDataFrame([], "stats array<double>, label int"))
    assert {row[0] for row in docs_of(spark, made_up_texts()).select(undecided.score(F.col("text"))).collect()} == {0.5}


def test_token_files_round_trip(spark, scratch_dir):
    texts = [*made_up_texts(), "it's A,b. İst ſs é.. <|endoftext|>"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs_of(spark, texts).repartition(5), f"{scratch_dir}/tokens", path, end_id=2)
    rows = token_files.read_token_files(spark, f"{scratch_dir}/tokens").orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    for i, (row, text) in enumerate(zip(rows, texts, strict=True)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.ids, row.ids_crc32) == (i, start, ids, zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)


def test_pieces_equal_the_library(spark):
    texts = [*made_up_texts(), "aaaaaaa ======= 🎉\x00 ▁x", "<s> </s>", "a" * 3000]
    encoded = docs_of(spark, texts).withColumn("ids", pieces.encode_pieces(F.col("text")))
    rows = encoded.withColumn("back", pieces.decode_pieces(F.col("ids"))).orderBy("doc_id").collect()
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.model_file(None))
    assert [r.ids for r in rows] == [model.encode(text or "") for text in texts]
    assert [r.back for r in rows] == [(text or "").replace("▁", " ") for text in texts]


def test_neighbours_are_exact_on_small_tables_and_find_most_on_larger(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16))
    vectors[100:200] = vectors[0]  # equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9100, [0.0] * 16), (9200, [float("nan")] * 16), (9300, [None] * 16), (9400, [1.0]), (None, [1.0] * 16)]
    for size, least in ((6, 1.0), (3000, 0.9)):
        table = spark.createDataFrame(rows[:size] + odd, "vec_id long, embedding array<double>")
        found = {}
        for r in nearest_neighbours(table, F.col("vec_id") % 100 == 0, k=10).orderBy("query_id", "rank").collect():
            found.setdefault(r.query_id, []).append(r.vec_id)
        hits = total = 0
        for query in range(0, size, 100):
            distance = np.sqrt(((vectors[:size] - vectors[query]) ** 2).sum(axis=1))
            distance[query] = np.inf
            best = np.argsort(distance, kind="stable")[: min(10, size - 1)]
            assert len(found[query]) == len(best)
            hits, total = hits + len({*best.tolist()} & {*found[query]}), total + len(best)
        assert hits >= least * total and len(found) == len(range(0, size, 100))


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10])  # the small limit forces ZIP64 records
def test_archived_pages_round_trip(spark, scratch_dir, monkeypatch, limit):
    rows = [(1, "http://a/ b\n", "x" * 1000), (2, None, "x" * 1000), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "", "é" * 5000), (None, "u", "x" * 1000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    packages = web_archives.write_packages(pages.coalesce(1), f"{scratch_dir}/packages", "2024-01-01T00:00:00Z")
    found = {r.page_id: r for r in web_archives.read_packages(packages).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: 2, 2: None, 3: None, 4: None, 5: None, 6: None, None: None}
    assert all(found[i].payload == (html or "").encode() for i, _, html in rows[1:])
    assert found[1].payload is None and found[1].payload_bytes == 1000 and found[1].payload_digest == found[2].payload_digest

    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    with zipfile.ZipFile(f"{scratch_dir}/wide.zip", "w") as package:
        package.writestr("first", b"0" * 50)
        package.writestr("second", b"12345678901234")
    files, path = open_storage(f"{scratch_dir}/wide.zip")
    with files.open_input_file(path) as source:
        start, length = web_archives.zip_members(source)["second"]
        source.seek(start)
        assert source.read(length) == b"12345678901234"


def test_language_model_beats_single_words(spark):
    rng = random.Random(4)
    follow = {w: rng.sample(WORDS, 2) for w in WORDS}
    texts = []
    for _ in range(200):  # every word is followed by one of two others
        text = [rng.choice(WORDS)]
        while len(text) < 40:
            text.append(rng.choice(follow[text[-1]]))
        texts.append(" ".join(text))
    texts += [None, "", "neverseen words"]
    rows = score_texts(docs_of(spark, texts), F.col("doc_id") % 4 != 0).collect()
    held = [r for r in rows if r.doc_id % 4 == 0]
    assert len(rows) == len(texts) and sum(r.score for r in held) > 0.75 * sum(r.base_score for r in held)
    assert {r.doc_id: (r.n_tokens, r.n_known) for r in rows if r.doc_id > 199} == {200: (1, 1), 201: (1, 1), 202: (3, 3)}
    assert all(r.score == 0 for r in score_texts(docs_of(spark, texts[:3]), F.lit(False)).collect())


def test_language_model_tells_words_with_equal_endings_apart(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 20_000)  # several blocks and buckets
    rng = random.Random(6)
    words = [f"{a}{b}ing" for a in "bdklmprst" for b in "aeiou"]
    follow = {w: rng.sample(words, 2) for w in words}
    texts = []
    for _ in range(300):
        text = [rng.choice(words)]
        while len(text) < 40:
            text.append(rng.choice(follow[text[-1]]))
        texts.append(" ".join(text))
    held = [r for r in score_texts(docs_of(spark, texts), F.col("doc_id") % 4 != 0).collect() if r.doc_id % 4 == 0]
    assert len(held) == 75 and sum(r.score for r in held) > 0.4 * sum(r.base_score for r in held)


def test_spans_of_long_texts_count_characters():
    text = "é漢 password=hunter2 " * 20_000  # made up for the test
    found = secrets.find_secrets(text.encode(), secrets.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    assert len(found) == 20_000 and all(text[s["start"] : s["end"]] == "password=hunter2" for s in found)
    assert secrets.without_spans(text, found, "*") == "é漢 * " * 20_000


def test_time_of_redaction_grows_with_the_text(spark):
    texts = ["é漢 password=hunter2 " * count for count in (1, 60_000)]  # made up for the test
    found = docs_of(spark, texts).withColumn("spans", secrets.secret_spans(F.col("text")))
    start = time.monotonic()
    rows = found.select(secrets.redact(F.col("text"), F.col("spans"), "*").alias("clean"), "doc_id").orderBy("doc_id").collect()
    assert [row.clean for row in rows] == ["é漢 * ", "é漢 * " * 60_000]
    assert time.monotonic() - start < 60  # squared time takes far longer
