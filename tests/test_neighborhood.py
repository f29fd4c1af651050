"""Neighbourhood jobs against SQL, and the operators on a small hand-made matrix."""

from itertools import combinations

import pytest

from revlens.operators import neighborhood as N
from revlens.operators import prepare as P
from revlens.operators.pairs import pearson_weights
from revlens.plans import neighborhood as J
from revlens.plans import neighborhood_sql as Q
from tests.compare import assert_same_rows
from tests.conftest import duck, sf_dir

CASES = [
    (J.training_ratings, Q.TRAINING_RATINGS_SQL),
    (J.user_centered_means, Q.USER_CENTERED_MEANS_SQL),
    (J.neighbor_loo_means, Q.NEIGHBOR_LOO_MEANS_SQL),
    (J.user_rating_profiles, Q.USER_RATING_PROFILES_SQL),
    (J.item_rating_profiles, Q.ITEM_RATING_PROFILES_SQL),
    (J.holdout_cold_pairs, Q.HOLDOUT_COLD_PAIRS_SQL),
    (J.user_pearson_weights, Q.USER_PEARSON_WEIGHTS_SQL),
    (J.item_pearson_weights, Q.ITEM_PEARSON_WEIGHTS_SQL),
    (J.user_pearson_weights_exact, Q.USER_PEARSON_WEIGHTS_EXACT_SQL),
    (J.top_user_neighbors, Q.TOP_USER_NEIGHBORS_SQL),
    (J.top_item_neighbors, Q.TOP_ITEM_NEIGHBORS_SQL),
    (J.user_cf_prediction_report, Q.USER_CF_PREDICTIONS_SQL),
    (J.item_cf_prediction_report, Q.ITEM_CF_PREDICTIONS_SQL),
    (J.user_cf_exact_means_prediction, Q.USER_CF_EXACT_PREDICTIONS_SQL),
    (J.item_cf_exact_means_prediction, Q.ITEM_CF_EXACT_PREDICTIONS_SQL),
    (J.user_cf_accuracy, Q.USER_CF_ACCURACY_SQL),
    (J.item_cf_accuracy, Q.ITEM_CF_ACCURACY_SQL),
    (J.baseline_user_mean_accuracy, Q.USER_MEAN_BASELINE_ACCURACY_SQL),
    (J.global_mean_baseline_accuracy, Q.GLOBAL_MEAN_BASELINE_ACCURACY_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_sql(spark, sf, job, sql):
    assert_same_rows(job(spark, sf_dir(sf)), duck(sf_dir(sf)), sql)


# Ratings before centring; (1, 50), (5, 60) and (6, 10) are held out.
MATRIX = {
    1: {10: 5, 20: 3, 30: 4, 40: 4, 50: 5},
    2: {10: 3, 20: 1, 30: 2, 40: 3, 50: 3},
    3: {10: 4, 20: 3, 30: 4, 40: 3, 50: 5},
    4: {10: 3, 20: 3, 30: 1, 40: 5, 50: 4},
    5: {10: 1, 20: 5, 30: 5, 40: 2, 50: 1, 60: 1},
    6: {10: 2, 20: 2, 60: 5},
}
HELD = [(1, 50), (5, 60), (6, 10)]


def _small(spark):
    rows = [(u, i, r, 100) for u, items in MATRIX.items() for i, r in items.items()]
    # A duplicate older re-rating that must lose to the ts=100 row.
    rows.append((2, 10, 5, 50))
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating int, ts long")
    holdout = spark.createDataFrame(
        [(u, i, MATRIX[u][i]) for u, i in HELD] + [(1, 50, 5)], "user_id long, item_id long, rating int"
    )
    return P.training_ratings(ratings, holdout), holdout


def test_weights_on_small_matrix(spark):
    train, _ = _small(spark)
    w = {(r.entity_a, r.entity_b): r.weight for r in pearson_weights(train, "user_id", "item_id").collect()}
    assert w[(1, 2)] == pytest.approx(0.632456, abs=1e-6)
    assert w[(1, 3)] == pytest.approx(0.5, abs=1e-6)
    assert (1, 4) not in w and (1, 6) not in w
    assert w[(1, 5)] == pytest.approx(-0.784465, abs=1e-6)
    ex = {(r.entity_a, r.entity_b): r.weight for r in pearson_weights(train, "user_id", "item_id", mode="exact").collect()}
    assert ex[(1, 2)] == pytest.approx(0.852803, abs=1e-6)
    assert ex[(1, 5)] == pytest.approx(-0.792118, abs=1e-6)


def test_pair_sums_equal_brute_force(spark):
    """Every pair with two or more shared groups, with its full sums and weights within [-1, 1]."""
    from revlens.operators.pairs import pair_moments

    train = P.training_ratings(
        spark.read.parquet(f"{sf_dir('sf0.001')}/ratings.parquet"),
        spark.read.parquet(f"{sf_dir('sf0.001')}/rating_holdout.parquet"),
    )
    raters = {}
    for row in train.collect():
        raters.setdefault(row.item_id, []).append((row.user_id, row.r))
    sums = {}
    for rows in raters.values():
        for (a, x), (b, y) in combinations(sorted(rows), 2):
            old = sums.get((a, b), (0,) * 6)
            sums[a, b] = tuple(s + v for s, v in zip(old, (1, x, y, x * x, y * y, x * y), strict=True))
    base = sorted(map(tuple, pair_moments(train, "item_id", "user_id", "r").collect()))
    assert base == sorted(pair + s for pair, s in sums.items() if s[0] > 1)
    for mode in ("truncated", "exact"):
        assert all(abs(r.weight) <= 1 for r in pearson_weights(train, "user_id", "item_id", mode=mode).collect())
    # Focus mode gives the same sums, as ordered pairs starting at a focus entity.
    focus = train.select("user_id").distinct().limit(40)
    ids = {r[0] for r in focus.collect()}
    directed = sorted(map(tuple, pair_moments(train, "item_id", "user_id", "r", focus=spark.createDataFrame([(i,) for i in ids], "user_id long")).collect()))
    expected = []
    for a, b, n, sa, sb, saa, sbb, sab in base:
        if a in ids:
            expected.append((a, b, n, sa, sb, saa, sbb, sab))
        if b in ids:
            expected.append((b, a, n, sb, sa, sbb, saa, sab))
    assert directed == sorted(expected)


def test_topk_sweep_matches_top3_accuracy(spark):
    sweep = {r.k: (r.scored, r.rmse) for r in J.user_cf_topk_sweep(spark, sf_dir("sf0.001"), max_k=5).collect()}
    assert sorted(sweep) == [1, 2, 3, 4, 5]
    report = J.user_cf_accuracy(spark, sf_dir("sf0.001")).collect()[0]
    assert sweep[3][0] == report.scored
    assert sweep[3][1] == pytest.approx(report.rmse, abs=1e-12)


def test_leave_one_out_divides_by_n_and_truncates(spark):
    # Centred ratings: user 1 has two ratings of +2; user 2 has -1 and -2.
    train = P.center_ratings(
        spark.createDataFrame([(1, 10, 5), (1, 20, 5), (2, 10, 2), (2, 30, 1)], "user_id long, item_id long, rating int")
    )
    got = {(r.user_id, r.item_id): (r.loo_trunc, r.loo_exact) for r in P.leave_one_out_means(train).collect()}
    assert got[(1, 10)] == (1, 2.0)
    assert got[(2, 10)] == (-1, -2.0)  # (-3 - -1) div 2 = -1, exact -2 / 1
    assert got[(2, 30)] == (0, -1.0)  # (-3 - -2) div 2 = 0 (toward zero)
    means = {r.user_id: (r.mean_trunc, r.mean_exact) for r in P.user_means(train).collect()}
    assert means[2] == (-1, -1.5)


def test_cold_pairs_and_duplicate_test_rows(spark, scratch_dir):
    ratings = spark.createDataFrame(
        [(1, 10, 4, 1), (1, 20, 3, 1), (2, 10, 5, 1), (3, 30, 2, 1)], "user_id long, item_id long, rating int, ts long"
    )
    # User 3's only rating is held out, so user 3 and item 30 are unseen in
    # training; user 2's only rating is held out as well.
    holdout = spark.createDataFrame(
        [(3, 30, 2), (1, 30, 5), (9, 10, 4), (2, 10, 5), (2, 10, 5)], "user_id long, item_id long, rating int"
    )
    ratings.write.parquet(f"{scratch_dir}/ratings.parquet")
    holdout.write.parquet(f"{scratch_dir}/rating_holdout.parquet")
    cold = {(r.user_id, r.item_id): (r.user_seen, r.item_seen) for r in J.holdout_cold_pairs(spark, scratch_dir).collect()}
    assert cold == {
        (3, 30): (False, False),
        (1, 30): (True, False),
        (9, 10): (False, True),
        (2, 10): (False, True),
    }
    report = J.baseline_user_mean_accuracy(spark, scratch_dir).collect()
    # Four distinct holdout rows; the repeated (2, 10, 5) row counts once.
    assert report[0].scored == 4


def test_top_k_tie_break(spark):
    cands = spark.createDataFrame(
        [
            (1, 50, 7, 0.9, 1),
            (1, 50, 9, 0.5000000000001, 1),
            (1, 50, 3, 0.5, 1),
            (1, 50, 5, 0.5, 1),
            (1, 50, 8, 0.0, 1),
            (1, 50, 2, -0.2, 1),
            (2, 60, 4, -0.3, 1),
        ],
        "user_id long, item_id long, neighbor long, weight double, r_n int",
    )
    got = {(r.user_id, r.item_id, r["rank"]): r.neighbor for r in N.top_k_neighbors(cands).collect()}
    # 0.5 and 0.5000000000001 tie at 9 places, so ids 3 and 5 come before 9.
    assert got == {(1, 50, 1): 7, (1, 50, 2): 3, (1, 50, 3): 5, (2, 60, 1): 4}
