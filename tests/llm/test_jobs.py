"""Whole results of the text jobs against plain Python over the same tables."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from revlens.llm import queries

WORDS = ["apple", "Été", "STONE", "river", "x1", "the", "of", "漢字", "blue", "a b"]
#: Made-up credentials and strings that only look like some.
KEYS = [
    'password = "hunter22"', "API_KEY: abc", "apikey='Zz9+/=._-k'", "Secret:\tabcdefgh", "AKIA" + "B2" * 8, "AKIAB2B2", "AKIA" + "Q" * 30,
    "0123456789abcdef" * 2, "0123456789abcdef01234567", "0123456789abcde", "token=token=abcdef", "passwd:AKIA" + "C3" * 9, "PASSWORDpassword=éabcdefg",
]


def crc(text):
    return zlib.crc32(str(text).encode())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    texts = [" ".join(rng.choices(WORDS + KEYS, k=rng.randint(1, 80))) for _ in range(150)]
    texts += [None, "", " \n\t\x0b ", texts[0], texts[0].upper(), " ".join(texts), *KEYS]
    return {3 * i - 40: text for i, text in enumerate(texts)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts):
    path = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def test_likelihood_counts(spark, folder, texts):
    tokens = {i: [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None] for i, text in texts.items()}
    count = Counter(token for i, own in tokens.items() if crc(i) % 7 != 2 for token in own)
    total, different = sum(count.values()), len(count)
    rows = queries.document_likelihood(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        own = tokens[row.doc_id]
        known = sum(count[token] > 0 for token in own)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (crc(row.doc_id) % 7 == 2, len(own), known, total)
        base = sum(math.log10((count[token] + 1) / (total + different + 1)) for token in own)
        assert row.base_score == pytest.approx(base) and -math.inf < row.score < 0


def known_secrets(text):
    """Spans of the known formats, kind by kind, by start."""
    named = r"""(?:[pP][aA][sS][sS][wW](?:[oO][rR])?[dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"""
    assign = re.finditer(named + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text)
    found = [(m.start(), 0, "assign", m.end()) for m in assign if len(m[1]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_secrets_of_known_formats(spark, folder, texts):
    rows = queries.secrets_in_documents(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        base = known_secrets(texts[row.doc_id] or "")
        number = Counter(kind for kind, _, _ in base)
        assert (row.n_assign, row.n_access, row.n_hex) == (number["assign"], number["access"], number["hex"])
        listed = [f"{kind}:{start}:{end}" for kind, start, end in base]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [span for span in row.spans.split(",") if span and not span.startswith("random")] == listed


def test_shards(spark, folder, texts):
    rows = sorted(queries.balanced_shards(spark, folder).collect(), key=lambda row: row.doc_id)
    raw = [(texts[i] or "").encode() for i in sorted(texts)]
    assert [(r.doc_id, r.size, r.text_crc32) for r in rows] == [(i, len(t) + 1, zlib.crc32(t)) for i, t in zip(sorted(texts), raw, strict=True)]
    assert {(r.law, r.grown_shard) for r in rows} == {("bytes", None)}
    place = Counter()
    for row in rows:
        assert 0 <= row.shard < 8 and row.slot == place[row.shard]
        place[row.shard] += 1


def test_archived_pages(spark, tmp_path):
    long = "<p>é漢</p>" * 100
    html = [long, "short", long, None, "", "short", "x" * 999, "x" * 999, "y" * 1000, "y" * 1000, long, "\r\n\r\nWARC/1.0\r\n"]
    pages = [(7 * i % 50, f"http://example.org/{i}", text) for i, text in enumerate(html)]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    payload = {page: (text or "").encode() for page, _, text in pages}
    want = set()
    for page, body in payload.items():
        last = max(other for other, same in payload.items() if same == body)
        revisit = len(body) >= 1000 and last != page
        want.add((page, len(body), hashlib.sha1(body).hexdigest(), "revisit" if revisit else "response", last if revisit else None))
    rows = queries.archived_pages(spark, str(tmp_path)).collect()
    assert len(rows) == len(pages)
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == want


def test_quality_of_held_out_documents(spark, tmp_path):
    rng = random.Random(9)
    good = {i: i % 2 for i in range(600)}
    docs = [(i, " ".join(rng.choices(WORDS, k=40)) + "." * (1 + 30 * (1 - label))) for i, label in good.items()] + [(600, None), (601, "")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    # Labels of held-out documents are wrong here: learning from them would show.
    labels = [(i, 1 - label if crc(i) % 3 == 1 else label, 0) for i, label in good.items()]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = queries.document_quality(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(602))
    assert all(r.held_out == (crc(r.doc_id) % 3 == 1) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 600]
    assert sum(r.predicted == good[r.doc_id] for r in held) >= 0.95 * len(held)
