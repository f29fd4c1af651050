"""Vector codes, whitening and packing against brute force and exact round trips, on small made-up rows."""

import hashlib
import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revlens.llm import queries
from revlens.llm.packing import pack_documents, plan_sequences, sequences
from revlens.llm.vector_codes import exact_products, fit_codebooks
from revlens.llm.whitening import eigenpairs_between, eigenvalues_above, fit_whitening, leading_eigenpairs

VECTORS = "vec_id long, embedding array<float>, label int, code string, found string"  # the last two clash with names used inside


def made_up_vectors(count=150, size=32, seed=2):
    """Random vectors with copies, repeated and null ids and labels, and some that can't be computed with."""
    rng = np.random.default_rng(seed)
    vectors = (rng.normal(size=(count, size)) * rng.uniform(0.1, 3, size)).astype(np.float32).tolist()
    rows = [(i * 7 % count, v, None if i % 5 == 0 else i % 3, "c", "f") for i, v in enumerate(vectors)]
    rows += [(3, vectors[9], 1, None, None), (None, vectors[5], 2, None, None), (1000, vectors[0], None, None, None)]
    bad = [None, [None, *vectors[0][1:]], [math.nan, *vectors[0][1:]], [-math.inf, *vectors[0][1:]], [], vectors[0][:16]]
    return rows, [(2000 + i, v, 1, None, None) for i, v in enumerate(bad)]


@pytest.fixture()
def vector_folder(spark, scratch_dir):
    good, bad = made_up_vectors()
    spark.createDataFrame(bad + good, VECTORS).repartition(5).write.parquet(f"{scratch_dir}/embeddings.parquet")
    spark.createDataFrame([], VECTORS).write.parquet(f"{scratch_dir}/empty/embeddings.parquet")
    return scratch_dir


def test_exact_products_of_large_integers():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-(1 << 29), 1 << 29, (2, 20, 8))
    assert (exact_products(a, b) == (a.astype(object) @ b.T.astype(object)).astype(np.int64)).all()


def test_codes_equal_brute_force(spark, vector_folder):
    good = sorted(made_up_vectors()[0], key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    parts = np.floor(np.array([row[1] for row in good], np.float64) * 256).astype(int).reshape(len(good), 16, 2)
    books = [parts[:64, k].tolist() for k in range(16)]

    def assign():
        out = []
        for vector in parts.tolist():
            costs = [[sum((x - y) ** 2 for x, y in zip(part, e, strict=True)) for e in book] for part, book in zip(vector, books, strict=True)]
            out.append([(min(cost), cost.index(min(cost))) for cost in costs])
        return out

    for _ in range(2):
        found = assign()
        for k in range(16):
            for entry in range(64):
                own = [parts[i, k].tolist() for i in range(len(good)) if found[i][k][1] == entry]
                if own:
                    books[k][entry] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    by_label = defaultdict(int)
    want = []
    for row, found in zip(good, assign(), strict=True):
        error = sum(cost for cost, _ in found)
        by_label[row[2]] += error
        want.append((row[0], "".join(f"{i:02x}" for _, i in found), error, row[2]))
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    want = [(vec_id, code, error, by_label[label], digest) for vec_id, code, error, label in want]
    got = queries.embedding_codes(spark, vector_folder)
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_decoded_codes_are_as_far_away_as_stated(spark):
    good, bad = made_up_vectors()
    rows, books = fit_codebooks(spark.createDataFrame(good + bad, VECTORS), parts=4, size=7, rounds=1, scale=64)
    found = rows.select("embedding", books.encode(F.col("embedding")).alias("x")).select("embedding", "x.*")
    for vector, _, error, decoded in found.withColumn("decoded", books.decode(F.col("code"))).collect():
        assert ((np.floor(np.array(vector) * 64) - np.array(decoded) * 64) ** 2).sum() == error


def test_codes_of_unfit_vectors(spark, vector_folder):
    assert queries.embedding_codes(spark, f"{vector_folder}/empty").isEmpty()
    frame = spark.createDataFrame(made_up_vectors()[0][:5], VECTORS)
    with pytest.raises(ValueError, match="equal parts"):
        fit_codebooks(frame, parts=5, size=4, rounds=1, scale=1)
    with pytest.raises(Exception, match="too large"):
        fit_codebooks(frame, parts=4, size=4, rounds=1, scale=1 << 40)


def test_whitened_components_equal_a_plain_decomposition(spark, vector_folder):
    good, _ = made_up_vectors()
    x = np.floor(np.array([row[1] for row in good], np.float64) * 1024).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    got = queries.whitened_embeddings(spark, vector_folder).toPandas()
    assert len(got) == 8 * n and set(got["n"]) == {n}
    assert got["identity_error"].nunique() == 1 and 0 <= got["identity_error"][0] < 1e-9
    want_deviation = ((n * x - sums) ** 2).sum(axis=1)
    assert sorted(got[got["component"] == 1]["deviation"]) == sorted(want_deviation)
    for k in range(8):
        own = got[got["component"] == k + 1].set_index("deviation")["whitened"].groupby(level=0).first()
        want = dict(zip(want_deviation, centred @ vectors[:, k] / np.sqrt(values[k]), strict=True))
        sign = np.sign(own.iloc[0] * want[own.index[0]])
        assert max(abs(value * sign - want[at]) for at, value in own.items()) < 1e-9
        assert np.allclose(got[got["component"] == k + 1]["explained"], values[k] / values.sum(), rtol=1e-9)


def test_whitening_of_few_and_equal_vectors(spark, vector_folder):
    assert queries.whitened_embeddings(spark, f"{vector_folder}/empty").isEmpty()
    rows = made_up_vectors()[0]
    for some, components in ((rows[:1] * 3, 0), (rows[:4], 3)):
        _, fitted = fit_whitening(spark.createDataFrame(some, VECTORS), components=8, scale=1024)
        assert fitted.axes.shape == (32, components)


def test_eigenpairs_of_awkward_matrices():
    rng = np.random.default_rng(4)
    turn = np.linalg.qr(rng.normal(size=(20, 20)))[0]
    for values in ([5.0] * 12 + [1.0] * 8, [1e6, 1, *[1e-3] * 18], [3.0, 2, 1, *[0.0] * 17], np.arange(20.0), [1.0] * 20):
        matrix = turn * np.array(values) @ turn.T
        matrix = (matrix + matrix.T) / 2
        assert eigenvalues_above(matrix, 0.5) == sum(value > 0.5 for value in values)
        found, vectors = leading_eigenpairs(matrix, 5)
        want = sorted(values, reverse=True)[: min(5, np.count_nonzero(values))]
        assert np.allclose(found, want, rtol=1e-9)
        assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-12)
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-9 * max(values)
    assert len(eigenpairs_between(np.diag([1.0, 2, 3]), 3.5, 4)[0]) == 0
    assert eigenvalues_above(np.array([[0.0, 1], [1, 0]]), 0) == 1


def test_planned_sequences_hold_every_piece_once():
    rng = np.random.default_rng(3)
    for capacity, lengths in [
        (100, rng.integers(1, 101, 3000)),
        (100, np.full(500, 37)),
        (100, [*np.full(400, 51), *np.full(10, 49), 100, 100]),
        (100, np.ones(250, int)),
        (8, rng.integers(1, 9, 40)),
        (2048, (rng.pareto(1.2, 5000) * 100).astype(int) % 2048 + 1),
        (10, []),
    ]:
        counts = np.bincount(np.array(lengths, int), minlength=capacity + 1)
        plan = plan_sequences(counts)
        places = defaultdict(list)
        for length in np.flatnonzero(counts).tolist():
            own = sorted(plan[plan[:, 0] == length].tolist(), key=lambda row: row[1])
            for row, end in zip(own, [*(row[1] for row in own[1:]), counts[length]], strict=True):
                _, first, sequence, together, offset = row
                for k in range(end - first):
                    places[sequence + k // together].append((offset + k % together * length, length))
        assert sum(map(len, places.values())) == counts.sum()
        for own in places.values():
            ends = np.cumsum([length for _, length in sorted(own)])
            assert [at for at, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= capacity
        alone = int(counts[capacity // 2 + 1 :].sum())  # no two of these fit together
        least = max(alone, math.ceil((counts * np.arange(capacity + 1)).sum() / capacity))
        assert len(places) <= 1.02 * least + 1 or lengths[0] == 37 and len(places) == 250


def test_packed_documents_equal_the_tokenizer(spark):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(5)
    words = ["apple", "Été", " river", "don't", "漢字", "x1", "\n", "  ", "🙂"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 80))) for _ in range(80)]
    texts += [None, "", "", texts[0], texts[0], "a <|endoftext|> b", "\n\n \t b", " " * 200_000 + "x", "word " * 127, "word " * 500]
    docs = spark.createDataFrame([(None if i == 5 else i % 85, text, 1, 2) for i, text in enumerate(texts)], "doc_id long, text string, part int, length int")
    packed = pack_documents(docs.repartition(4), 64, tokenizer, end_id=0, with_ids=True).cache()

    want, library = [], Tokenizer.from_file(tokenizer)
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        first = (len(ids) - 1) % 64 + 1
        for piece, start in enumerate([0, *range(first, len(ids), 64)]):
            own = ids[start : first if piece == 0 else start + 64]
            want.append((None if i == 5 else i % 85, piece, start, len(own), zlib.crc32(np.array(own, "<u4")), own))
    rows = packed.collect()
    got = [(r.doc_id, r.piece, r.start, r.length, r.ids_crc32, r.ids) for r in rows]
    assert sorted(got, key=str) == sorted(want, key=str)

    filled = {row.sequence_id: row.ids for row in sequences(packed).collect()}
    assert max(map(len, filled.values())) <= 64
    assert sum(map(len, filled.values())) == sum(len(row[5]) for row in want)
    assert all(filled[r.sequence_id][r.offset : r.offset + r.length] == r.ids for r in rows)
    assert pack_documents(docs.limit(0), 64, tokenizer, end_id=0).isEmpty()
