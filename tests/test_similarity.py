"""Similarity joins: hand-built sets, SQL for the exact joins, laws for LSH."""

import random
from itertools import combinations

import pytest

from revlens.operators import similarity as S
from revlens.operators.components import connected_components
from revlens.plans import similarity as J
from tests.compare import assert_same_rows
from tests.conftest import duck, sf_dir

SETS = {1: {1, 2, 3, 4}, 2: {1, 2, 3}, 3: {3, 4}, 4: {1, 2, 3, 4}, 5: {4}, 6: {9}}


def _pairs(spark):
    rows = [(item, user) for item, users in SETS.items() for user in users]
    return S.set_pairs(spark.createDataFrame(rows, "item long, user long"), "item", "user")


def _dict(df):
    return {(r.entity_a, r.entity_b): r.similarity for r in df.collect()}


def test_exact_jaccard_small(spark):
    got = _dict(S.exact_similar_pairs(_pairs(spark), 0.5, "jaccard"))
    assert got == pytest.approx({(1, 4): 1.0, (1, 2): 0.75, (2, 4): 0.75, (1, 3): 0.5, (3, 4): 0.5, (3, 5): 0.5})


def test_exact_cosine_small(spark):
    got = _dict(S.exact_similar_pairs(_pairs(spark), 0.5, "cosine"))
    assert len(got) == 8
    assert got[(2, 4)] == pytest.approx(0.866025, abs=1e-6)
    assert got[(1, 5)] == pytest.approx(0.5)


@pytest.mark.parametrize("threshold", [0.05, 0.2, 0.5, 0.9, 1.0])
@pytest.mark.parametrize("measure", ["jaccard", "cosine"])
def test_prefix_filter_equals_brute_force(spark, threshold, measure):
    pairs = S.set_pairs(spark.read.parquet(f"{sf_dir('sf0.001')}/ratings.parquet"), "item_id", "user_id")
    sets = {}
    for r in pairs.collect():
        sets.setdefault(r.entity, set()).add(r.token)
    keys = sorted(sets)
    expected = {}
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            c = len(sets[a] & sets[b])
            if not c:
                continue
            score = c / len(sets[a] | sets[b]) if measure == "jaccard" else c / (len(sets[a]) * len(sets[b])) ** 0.5
            if score >= threshold:
                expected[(a, b)] = score
    got = _dict(S.exact_similar_pairs(pairs, threshold, measure))
    assert got == pytest.approx(expected)


def test_late_shared_tokens_make_no_candidates(spark, monkeypatch):
    # Every two items share two users of six, who come last as they are the most frequent ones.
    rows = [(item, user) for item in range(50) for user in (-2, -1, 2 * item, 2 * item + 1)]
    pairs = S.set_pairs(spark.createDataFrame(rows, "item long, user long"), "item", "user")
    compared = []
    monkeypatch.setattr(S, "verify_pairs", lambda candidates, *_: compared.append(candidates.count()))
    S.exact_similar_pairs(pairs, 0.5, "jaccard")
    assert compared == [0]


def test_lsh_finds_identical_sets_and_scores_exactly(spark):
    jac = _dict(S.jaccard_lsh_pairs(_pairs(spark)))
    assert (1, 4) in jac and set(jac) <= {(1, 4), (1, 2), (2, 4), (1, 3), (3, 4), (3, 5)}
    cos = _dict(S.cosine_lsh_pairs(_pairs(spark)))
    assert (1, 4) in cos and all(v >= 0.5 for v in cos.values())


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_lsh_results_are_subsets_with_exact_scores(spark, sf):
    exact = {(r.item_a, r.item_b): r.similarity for r in J.exact_jaccard_similar_items(spark, sf_dir(sf)).collect()}
    lsh = {(r.item_a, r.item_b): r.similarity for r in J.jaccard_lsh_similar_items(spark, sf_dir(sf)).collect()}
    assert set(lsh) <= set(exact) and all(lsh[k] == exact[k] for k in lsh)
    exact_c = {(r.item_a, r.item_b): r.similarity for r in J.exact_cosine_similar_items(spark, sf_dir(sf)).collect()}
    lsh_c = {(r.item_a, r.item_b): r.similarity for r in J.cosine_lsh_similar_items(spark, sf_dir(sf)).collect()}
    assert set(lsh_c) <= set(exact_c) and all(lsh_c[k] == exact_c[k] for k in lsh_c)
    assert all(exact_c[k] >= exact[k] for k in exact)


def test_cosine_search_finds_most_pairs(spark):
    # 150 pairs of sets at a cosine of 0.5 or little more, where a signature says least.
    rng = random.Random(11)
    rows = []
    for n in range(150):
        tokens = rng.sample(range(10**6), 40 + n)
        half = len(tokens) // 2 + 1
        rows += [(2 * n, t) for t in tokens] + [(2 * n + 1, t) for t in [*tokens[:half], *rng.sample(range(10**6, 2 * 10**6), len(tokens) - half)]]
    found = S.cosine_lsh_pairs(S.set_pairs(spark.createDataFrame(rows, "item long, user long"), "item", "user")).count()
    assert 135 <= found <= 150


def test_cosine_search_scores_few_dissimilar_pairs(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(n, token) for n in range(300) for token in rng.sample(range(10**5), 60)] + [(300, token) for token in range(60)] + [(301, token) for token in range(30)]
    scored = []
    verify = S.verify_pairs
    monkeypatch.setattr(S, "verify_pairs", lambda candidates, *rest: scored.append(candidates.count()) or verify(candidates, *rest))
    found = _dict(S.cosine_lsh_pairs(S.set_pairs(spark.createDataFrame(rows, "item long, user long"), "item", "user")))
    assert found == pytest.approx({(300, 301): 0.5**0.5}) and scored == [1]


def test_jaccard_recall_meets_banding_bound(spark):
    row = J.jaccard_lsh_recall(spark, sf_dir("sf0.1")).collect()[0]
    exact = [r.similarity for r in J.exact_jaccard_similar_items(spark, sf_dir("sf0.1")).collect()]
    assert row.exact_pairs == len(exact) and row.found_pairs <= row.exact_pairs
    if len(exact) >= 100:
        expected = sum(S.expected_minhash_recall(s) for s in exact) / len(exact)
        assert row.recall >= expected - 0.05


def test_components_of_chains_cycles_and_stars(spark):
    rng = random.Random(7)
    chain = rng.sample(range(300), 300)
    links = list(zip(chain, chain[1:], strict=False)) + [(1000 + i, 1001 + i) for i in range(90)]  # in random and in rising order
    links += [(2000, 2000 + i) for i in range(1, 200)] + [(3000, 3001), (3001, 3002), (3002, 3000), (3001, 3000)]
    links += [(4000, 4000)]  # linked to itself only: no group
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert len(found) == len({r.member for r in found}) == 300 + 91 + 200 + 3
    assert {r.member // 1000 * 1000 for r in found if r.root != r.member // 1000 * 1000} == set()
    assert connected_components(spark.createDataFrame([], "a string, b string"), "a", "b").isEmpty()


def test_similar_groups_reach_over_dissimilar_members(spark):
    # Each set shares 6 tokens with the next of 8, and none with the fifth after it; 40 copies of the last.
    sets = {n: set(range(2 * n, 2 * n + 8)) for n in range(8)} | {100 + n: set(range(14, 22)) for n in range(40)}
    sets |= {50: {900, 901}, 51: {901, 900}, 52: {902}}
    rows = [(f"{name:03}", token) for name, tokens in sets.items() for token in tokens]
    groups = S.similar_groups(S.set_pairs(spark.createDataFrame(rows, "item string, user long"), "item", "user"))
    got = {r.entity: (r.group_id, r.group_size) for r in groups.collect()}
    assert got == {f"{n:03}": ("000", 48) for n in [*range(8), *range(100, 140)]} | {"050": ("050", 2), "051": ("050", 2)}


def test_banding_curve_counts_every_pair(spark):
    rng = random.Random(3)
    base = [rng.sample(range(5000), 30) for _ in range(60)]
    sets = dict(enumerate(base)) | {60 + n: [*users[: rng.randint(3, 30)], *rng.sample(range(5000), rng.randint(0, 9))] for n, users in enumerate(base * 4)}
    sets |= {900: [1, 2], 901: [1, 2], 902: list(range(6000, 6010)), 903: list(range(6003, 6010))}  # J = 1 and exactly 7/10
    frame = spark.createDataFrame([(item, user) for item, users in sets.items() for user in users], "item long, user long")
    rows = S.banding_curve(S.set_pairs(frame, "item", "user"), J.BANDINGS).collect()
    assert len(rows) == 70
    buckets = {n: [] for n in range(10)}
    for a, b in combinations(map(set, sets.values()), 2):
        if common := len(a & b):
            buckets[min(9, 10 * common // len(a | b))].append(common / len(a | b))
    for r in rows:
        own = buckets[r.bucket]
        assert r.pairs == len(own) and r.found <= r.pairs
        if own:
            want = sum(S.expected_minhash_recall(j, r.bands, r.band_rows) for j in own) / len(own)
            assert r.expected_recall == pytest.approx(want, abs=1e-6) and r.recall == r.found / r.pairs
            assert r.bucket < 5 or len(own) < 40 or abs(r.recall - want) <= 3 / len(own) ** 0.5
        else:
            assert r.recall is None and r.expected_recall is None


def test_banding_curve_shuffles_no_pairs(spark, monkeypatch):
    # Results of a task: ten rows a setting, however many pairs there are.
    met = []
    meet = S.meet_in_blocks
    monkeypatch.setattr(S, "meet_in_blocks", lambda *args: met.append(meet(*args)) or met[0])
    frame = spark.createDataFrame([(item, user) for item in range(200) for user in (0, item)], "item long, user long")
    assert sum(r.pairs for r in S.banding_curve(S.set_pairs(frame, "item", "user"), [(20, 6)]).collect()) == 200 * 199 // 2
    assert met[0].count() <= 10 * 21


def test_curve_agrees_with_the_banding_search(spark):
    pairs = S.set_pairs(spark.read.parquet(f"{sf_dir('sf0.01')}/ratings.parquet"), "item_id", "user_id")
    curve = S.banding_curve(pairs, [(20, 6), (40, 3)]).groupBy("bands").sum("found").collect()
    signatures = S.minhash_signatures(pairs)
    for bands, found in curve:
        assert found == S.lsh_candidate_pairs(signatures, bands, 120 // bands).count()


def test_dense_index(spark):
    idx = J.item_index(spark, sf_dir("sf0.01")).orderBy("item_id").collect()
    assert [r.idx for r in idx] == list(range(len(idx)))


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (J.item_index, J.ITEM_INDEX_SQL),
        (J.item_user_sets, J.ITEM_USER_SETS_SQL),
        (J.exact_jaccard_similar_items, J.EXACT_JACCARD_ITEMS_SQL),
        (J.exact_cosine_similar_items, J.EXACT_COSINE_ITEMS_SQL),
        (J.exact_jaccard_similar_products, J.EXACT_JACCARD_PRODUCTS_SQL),
        (J.training_jaccard_pairs, J.TRAINING_JACCARD_PAIRS_SQL),
        (J.similar_item_groups, J.SIMILAR_ITEM_GROUPS_SQL),
        (J.top_item_neighbors_similar_only, J.TOP_ITEM_NEIGHBORS_SIMILAR_ONLY_SQL),
        (J.item_cf_similar_pairs_prediction, J.ITEM_CF_SIMILAR_PAIRS_PREDICTIONS_SQL),
        (J.item_cf_similar_pairs_accuracy, J.ITEM_CF_SIMILAR_PAIRS_ACCURACY_SQL),
    ],
)
def test_jobs_match_sql(spark, sf, job, sql):
    assert_same_rows(job(spark, sf_dir(sf)), duck(sf_dir(sf)), sql)


def test_similar_pairs_reader_keeps_64_bit_ids(spark, scratch_dir):
    path = f"{scratch_dir}/pairs"
    lines = ["16777217, 16777216, 0.5", "16777216, 16777217, 0.9", "5, 5, 1.0", "3, 9007199254740993, 0.1"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    from revlens.sources.readers import read_similar_pairs

    got = sorted(tuple(r) for r in read_similar_pairs(spark, path).collect())
    assert got == [(3, 9007199254740993), (16777216, 16777217)]


def test_cosine_restricted_accuracy_report(spark):
    rows = J.item_cf_cosine_lsh_accuracy(spark, sf_dir("sf0.001")).collect()
    assert [r.bucket for r in rows] == [">=0 and <1", ">=1 and <2", ">=2 and <3", ">=3 and <4", ">=4"]
    assert sum(r.n for r in rows) == rows[0].scored > 0
    assert rows[0].rmse is not None and rows[0].rmse >= 0
