"""Pairs that are built block by block: results don't depend on the blocks, and pairs aren't shuffled or stored."""

import random
from itertools import combinations
from math import sqrt

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.classic.dataframe import DataFrame as Stored

from revlens.operators import blocks, pairs
from revlens.operators.pairs import pair_moments, pearson_weights, weights_of_pairs
from revlens.operators.similarity import exact_similar_pairs
from revlens.plans import neighborhood as J
from revlens.plans import similarity as R
from tests.conftest import sf_dir

ROWS = "user_id long, item_id long, r int"


@pytest.fixture()
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 40)
    monkeypatch.setattr(blocks, "PAIRS_AT_ONCE", 16)


def _ratings() -> dict[int, dict[int, int]]:
    """Made-up ratings: 40 users, of whom nearly all rated item 0."""
    rng = random.Random(5)
    return {user: {item: rng.randint(-2, 2) for item in range(12) if rng.random() < (0.9 if item == 0 else 0.3)} for user in range(40)}


def _frame(spark, ratings):
    return spark.createDataFrame([(u, i, r) for u, items in ratings.items() for i, r in items.items()], ROWS)


def test_sums_in_many_small_blocks(spark, tiny_blocks):
    ratings = _ratings()
    expected = []
    for a, b in combinations(ratings, 2):
        both = [(ratings[a][i], ratings[b][i]) for i in ratings[a].keys() & ratings[b].keys()]
        if len(both) > 1:
            terms = [(1, x, y, x * x, y * y, x * y) for x, y in both]
            expected.append((a, b, *map(sum, zip(*terms, strict=True))))
    assert sorted(map(tuple, pair_moments(_frame(spark, ratings), "item_id", "user_id", "r").collect())) == expected


def test_cosine_in_many_small_blocks(spark, tiny_blocks):
    ratings = {user: items for user, items in _ratings().items() if items}
    sets = _frame(spark, ratings).selectExpr("cast(user_id as string) entity", "item_id token")
    expected = {}
    for a, b in combinations(sorted(ratings, key=str), 2):
        common = len(ratings[a].keys() & ratings[b].keys())
        if common / sqrt(len(ratings[a]) * len(ratings[b])) >= 0.5:
            expected[str(a), str(b)] = common
    got = exact_similar_pairs(sets, 0.5, "cosine")
    assert {(r.entity_a, r.entity_b): r.n_common for r in got.collect()} == expected


def test_rows_are_small_when_shuffled():
    """Made-up ratings take less than 5 bytes each, and none is lost or changed."""
    rng = np.random.default_rng(5)
    e, g, v = rng.integers(10**9, 10**9 + 10**5, 60_000), rng.integers(10**7, 10**7 + 2_000, 60_000), rng.integers(-2, 3, 60_000)
    rows = pa.record_batch({"block": pa.array(e % 3, pa.int32()), "e": e, "g": g, "v": v})
    packed = pa.Table.from_batches(blocks.packer(iter([rows.slice(at, 10_000) for at in range(0, 60_000, 10_000)])))
    assert packed.nbytes < 5 * len(e)
    for block, part in zip(packed["block"].to_pylist(), packed["rows"].chunks[0], strict=True):
        own = blocks.from_bytes(pa.chunked_array([[part.as_py()]], pa.binary()))
        expected = sorted(zip(*(x[e % 3 == block].tolist() for x in (e, g, v)), strict=True))
        assert sorted(zip(*(own[name].to_pylist() for name in ("e", "g", "v")), strict=True)) == expected


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("entity,group,mode", [("user_id", "item_id", "truncated"), ("user_id", "item_id", "exact"), ("item_id", "user_id", "truncated")])
def test_weights_never_shuffle_pairs(spark, capsys, entity, group, mode):
    plan = _plan(pearson_weights(_frame(spark, _ratings()), entity, group, mode), capsys)
    assert "hashpartitioning(cell" in plan and "hashpartitioning(entity_a" not in plan


def test_cosine_never_shuffles_pairs(spark, capsys):
    sets = _frame(spark, _ratings()).selectExpr("user_id entity", "item_id token")
    assert "hashpartitioning(entity_a" not in _plan(exact_similar_pairs(sets, 0.5, "cosine"), capsys)


@pytest.mark.parametrize(
    "job",
    [
        J.top_user_neighbors,
        J.user_cf_accuracy,
        J.user_cf_exact_means_prediction,
        J.user_cf_prediction_report,
        J.user_cf_topk_sweep,
        J.top_item_neighbors,
        J.item_cf_accuracy,
        J.item_cf_exact_means_prediction,
        J.item_cf_prediction_report,
    ],
)
def test_predictions_store_no_weights(spark, monkeypatch, job):
    """No stored table has more rows than the ratings."""
    stored, checkpoint = [], Stored.checkpoint

    def counted(self, *args, **kwargs):
        stored.append(checkpoint(self, *args, **kwargs))
        return stored[-1]

    monkeypatch.setattr(Stored, "checkpoint", counted)
    job(spark, sf_dir("sf0.001")).collect()
    assert max(table.count() for table in stored) <= spark.read.parquet(f"{sf_dir('sf0.001')}/ratings.parquet").count()


def test_weights_of_listed_pairs(spark):
    rows = _frame(spark, _ratings())
    every = {(r.entity_a, r.entity_b): (r.n_common, r.weight) for r in pearson_weights(rows, "item_id", "user_id").collect()}
    listed = spark.createDataFrame([(3, 1), (1, 3), (2, 5), (0, 7), (4, 4)], "x long, y long")
    got = {(r.entity_a, r.entity_b): (r.n_common, r.weight) for r in weights_of_pairs(rows, listed, "item_id", "user_id").collect()}
    assert got == {pair: pytest.approx(every[pair]) for pair in [(1, 3), (2, 5), (0, 7)] if pair in every}


@pytest.mark.parametrize(
    "job",
    [
        R.item_cf_similar_pairs_prediction,
        R.top_item_neighbors_similar_only,
        R.item_cf_similar_pairs_accuracy,
        R.item_cf_lsh_prediction_report,
        R.item_cf_cosine_lsh_prediction,
        R.item_cf_cosine_lsh_accuracy,
    ],
)
def test_restricted_predictions_weigh_listed_pairs_only(spark, monkeypatch, job):
    def refuse(*args, **kwargs):
        raise AssertionError("weights of all pairs")

    monkeypatch.setattr(pairs, "meet_in_blocks", refuse)
    job(spark, sf_dir("sf0.001")).collect()
