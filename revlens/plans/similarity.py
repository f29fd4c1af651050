"""Similarity jobs over rated items (rater sets) and reviewed products
(reviewer sets), and item-based prediction restricted to similar pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import neighborhood as N
from revlens.operators import prepare as P
from revlens.operators import similarity as S
from revlens.operators.evaluate import evaluate_predictions
from revlens.operators.pairs import weights_of_pairs
from revlens.plans.common import load_training, output_dir, publish
from revlens.plans.neighborhood import write_prediction_outputs
from revlens.plans.neighborhood_sql import (
    ACCURACY_SELECT,
    ITEM_WEIGHT_CTES,
    SELECT_PREDICTIONS,
    TRAINING_CTES,
    _with,
    item_cf_prediction_ctes,
    item_neighbor_ctes,
)
from revlens.session import materialize
from revlens.sources.readers import read_holdout, read_ratings, read_reviews, read_similar_pairs
from revlens.sources.sinks import write_triples

THRESHOLD = 0.5
#: Ways to cut 120 min-hash values into bands: (bands, rows).
BANDINGS = [(60, 2), (40, 3), (30, 4), (24, 5), (20, 6), (15, 8), (12, 10)]

ITEM_INDEX_SQL = """
SELECT item_id, row_number() OVER (ORDER BY item_id) - 1 AS idx FROM (SELECT DISTINCT item_id FROM ratings)
"""

ITEM_USER_SETS_SQL = """
SELECT item_id, list_sort(list(DISTINCT user_id)) AS users, count(DISTINCT user_id) AS n_users
FROM ratings GROUP BY item_id
"""


def _set_similarity_sql(pairs: str, measure: str, names=("item_a", "item_b"), with_common: bool = True) -> str:
    score = "common / (sa.n + sb.n - common)" if measure == "jaccard" else "common / sqrt(sa.n * sb.n)"
    common_col = ", common AS n_common" if with_common else ""
    return f"""
WITH p AS ({pairs}),
s AS (SELECT e, count(*) AS n FROM p GROUP BY e),
c AS (SELECT a.e AS ea, b.e AS eb, count(*) AS common FROM p a JOIN p b ON a.t = b.t AND a.e < b.e GROUP BY a.e, b.e)
SELECT ea AS {names[0]}, eb AS {names[1]}, {score} AS similarity{common_col}
FROM c JOIN s sa ON sa.e = c.ea JOIN s sb ON sb.e = c.eb
WHERE {score} >= 0.5
"""


_RATED = "SELECT DISTINCT item_id AS e, user_id AS t FROM ratings"
_REVIEWED = "SELECT DISTINCT asin AS e, reviewer_id AS t FROM reviews WHERE asin IS NOT NULL AND reviewer_id IS NOT NULL"
_TRAINING = """SELECT DISTINCT r.item_id AS e, r.user_id AS t FROM ratings r
  WHERE NOT EXISTS (SELECT 1 FROM rating_holdout h WHERE h.user_id = r.user_id AND h.item_id = r.item_id)"""

EXACT_JACCARD_ITEMS_SQL = _set_similarity_sql(_RATED, "jaccard")
EXACT_COSINE_ITEMS_SQL = _set_similarity_sql(_RATED, "cosine")
EXACT_JACCARD_PRODUCTS_SQL = _set_similarity_sql(_REVIEWED, "jaccard", ("asin_a", "asin_b"))
TRAINING_JACCARD_PAIRS_SQL = _set_similarity_sql(_TRAINING, "jaccard", with_common=False)

SIMILAR_ITEM_GROUPS_SQL = f"""
WITH RECURSIVE link AS (SELECT item_a AS a, item_b AS b FROM ({EXACT_JACCARD_ITEMS_SQL})),
both_ways AS (SELECT a, b FROM link UNION ALL SELECT b, a FROM link),
reached(a, b) AS (SELECT a, a FROM both_ways UNION SELECT r.a, w.b FROM reached r JOIN both_ways w ON w.a = r.b)
SELECT a AS item_id, min(b) AS group_id, count(*) AS group_size FROM reached GROUP BY a
"""

# Training-split item pairs with Jaccard >= 0.5, for the restricted neighbour lists.
_SIMILAR_CTE = """
tp AS (SELECT DISTINCT item_id AS e, user_id AS t FROM train),
tps AS (SELECT e, count(*) AS n FROM tp GROUP BY e),
tpc AS (SELECT a.e AS ea, b.e AS eb, count(*) AS common FROM tp a JOIN tp b ON a.t = b.t AND a.e < b.e GROUP BY a.e, b.e),
sim_pairs AS (SELECT ea AS item_a, eb AS item_b FROM tpc JOIN tps sa ON sa.e = tpc.ea JOIN tps sb ON sb.e = tpc.eb
              WHERE common / (sa.n + sb.n - common) >= 0.5)
"""
_SIMILAR_CF = _with(TRAINING_CTES, ITEM_WEIGHT_CTES, _SIMILAR_CTE, item_neighbor_ctes("item_w", "sim_pairs"), item_cf_prediction_ctes())

TOP_ITEM_NEIGHBORS_SIMILAR_ONLY_SQL = _with(
    TRAINING_CTES, ITEM_WEIGHT_CTES, _SIMILAR_CTE, item_neighbor_ctes("item_w", "sim_pairs")
) + "\nSELECT user_id, item_id, neighbor, weight, rank FROM itop"
ITEM_CF_SIMILAR_PAIRS_PREDICTIONS_SQL = _SIMILAR_CF + SELECT_PREDICTIONS
ITEM_CF_SIMILAR_PAIRS_ACCURACY_SQL = _SIMILAR_CF + ACCURACY_SELECT


def _rated_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.set_pairs(read_ratings(spark, data_dir), "item_id", "user_id")


def _reviewed_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.set_pairs(read_reviews(spark, data_dir), "asin", "reviewer_id")


def _training_sets(train: DataFrame) -> DataFrame:
    return S.set_pairs(train, "item_id", "user_id")


def _items(df: DataFrame, extra=("similarity",)) -> DataFrame:
    return df.select(F.col("entity_a").alias("item_a"), F.col("entity_b").alias("item_b"), *extra)


def _products(df: DataFrame, extra=("similarity",)) -> DataFrame:
    return df.select(F.col("entity_a").alias("asin_a"), F.col("entity_b").alias("asin_b"), *extra)


# --- layouts --------------------------------------------------------------------------


def item_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based index of rated item numbers in ascending order."""
    return P.dense_index(read_ratings(spark, data_dir), "item_id", "idx")


def item_user_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated item: the ascending distinct users who rated it and their count."""
    return P.item_user_sets(read_ratings(spark, data_dir))


# --- exact joins ----------------------------------------------------------------------


def exact_jaccard_similar_items(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """All item pairs with rater-set Jaccard >= threshold."""
    return _items(S.exact_similar_pairs(_rated_sets(spark, data_dir), threshold, "jaccard"), ("similarity", "n_common"))


def exact_cosine_similar_items(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """All item pairs with binary rater-vector cosine >= threshold."""
    return _items(S.exact_similar_pairs(_rated_sets(spark, data_dir), threshold, "cosine"), ("similarity", "n_common"))


def exact_jaccard_similar_products(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """All product pairs with reviewer-set Jaccard >= threshold."""
    return _products(S.exact_similar_pairs(_reviewed_sets(spark, data_dir), threshold, "jaccard"), ("similarity", "n_common"))


def training_jaccard_pairs(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Item pairs with Jaccard >= threshold over the training split only."""
    train, _ = load_training(spark, data_dir)
    return _items(S.exact_similar_pairs(_training_sets(train), threshold, "jaccard"))


# --- approximate joins ------------------------------------------------------------------


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """120 min-hash values of every rated item's rater set."""
    return S.minhash_signatures(_rated_sets(spark, data_dir)).select(F.col("entity").alias("item_id"), "signature")


def lsh_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item pairs agreeing on all six rows of at least one of 20 bands."""
    sigs = materialize(S.minhash_signatures(_rated_sets(spark, data_dir)))
    return _items(S.lsh_candidate_pairs(sigs), ())


def jaccard_lsh_similar_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Item pairs with Jaccard >= 0.5 found by min-hash banding; written as text triples."""
    result = publish(_items(S.jaccard_lsh_pairs(_rated_sets(spark, data_dir))).orderBy("item_a", "item_b"))
    write_triples(result, output_dir(spark, out_dir, "jaccard_lsh_items"), ("item_a", "item_b", "similarity"))
    return result


def jaccard_lsh_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs with reviewer-set Jaccard >= 0.5 found by min-hash banding."""
    return _products(S.jaccard_lsh_pairs(_reviewed_sets(spark, data_dir)))


def cosine_lsh_similar_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Item pairs with cosine >= 0.5 found by the permuted hyperplane search; written as triples."""
    result = publish(_items(S.cosine_lsh_pairs(_rated_sets(spark, data_dir))).orderBy("item_a", "item_b"))
    write_triples(result, output_dir(spark, out_dir, "cosine_lsh_items"), ("item_a", "item_b", "similarity"))
    return result


def jaccard_lsh_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of true Jaccard >= 0.5 item pairs that min-hash banding finds."""
    sets = materialize(_rated_sets(spark, data_dir))
    exact = materialize(S.exact_similar_pairs(sets, THRESHOLD, "jaccard"))
    return S.recall_row(spark, THRESHOLD, exact, S.jaccard_lsh_pairs(sets))


def cosine_lsh_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of true cosine >= 0.5 item pairs that the hyperplane search finds."""
    sets = materialize(_rated_sets(spark, data_dir))
    exact = materialize(S.exact_similar_pairs(sets, THRESHOLD, "cosine"))
    return S.recall_row(spark, THRESHOLD, exact, S.cosine_lsh_pairs(sets))


def similar_item_groups(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Item numbers that name one product: items with similar rater sets, directly or through others."""
    groups = S.similar_groups(_rated_sets(spark, data_dir), threshold)
    return groups.withColumnRenamed("entity", "item_id")


def jaccard_lsh_banding_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of item pairs that min-hash banding finds, by similarity, to choose bands and rows."""
    return S.banding_curve(materialize(_rated_sets(spark, data_dir)), BANDINGS)


# --- prediction restricted to similar items -----------------------------------------------


def _restricted_item_cf(train: DataFrame, holdout: DataFrame, similar: DataFrame) -> tuple[DataFrame, DataFrame]:
    weights = weights_of_pairs(train, similar.select("item_a", "item_b"), "item_id", "user_id")
    weights = materialize(N.directed_weights(weights, "entity_a", "entity_b", "item_id"))
    top = publish(N.top_k_neighbors(N.item_neighbor_candidates(train, holdout, weights, similar)))
    return top, N.predict_item_cf(train, holdout, top)


def _training_similar(train: DataFrame) -> DataFrame:
    return materialize(_items(S.exact_similar_pairs(_training_sets(train), THRESHOLD, "jaccard")))


def top_item_neighbors_similar_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three neighbours per held-out pair among items similar to the target."""
    train, holdout = load_training(spark, data_dir)
    top, _ = _restricted_item_cf(train, holdout, _training_similar(train))
    return top.select("user_id", "item_id", "neighbor", "weight", "rank")


def _similar_pairs_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    train, holdout = load_training(spark, data_dir)
    return _restricted_item_cf(train, holdout, _training_similar(train))[1]


def item_cf_similar_pairs_prediction(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Item-based prediction with neighbours limited to training-similar items; with reports."""
    preds = _similar_pairs_predictions(spark, data_dir)
    return write_prediction_outputs(spark, preds, read_holdout(spark, data_dir), out_dir, "item_cf_similar")


def item_cf_similar_pairs_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of item-based prediction limited to training-similar items."""
    return evaluate_predictions(read_holdout(spark, data_dir), _similar_pairs_predictions(spark, data_dir))


def item_cf_lsh_prediction_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Min-hash similar pairs of the training split written to a pairs folder,
    read back, and used to restrict item-based prediction; with reports."""
    train, holdout = load_training(spark, data_dir)
    base = output_dir(spark, out_dir, "item_cf_lsh")
    pairs = _items(S.jaccard_lsh_pairs(_training_sets(train)))
    write_triples(pairs, f"{base}/similar_pairs", ("item_a", "item_b", "similarity"))
    similar = read_similar_pairs(spark, f"{base}/similar_pairs")
    _, preds = _restricted_item_cf(train, holdout, similar)
    return write_prediction_outputs(spark, preds, holdout, base, "item_cf_lsh")


def item_cf_cosine_lsh_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-based prediction restricted to pairs found by the cosine search on the training split."""
    train, holdout = load_training(spark, data_dir)
    similar = materialize(_items(S.cosine_lsh_pairs(_training_sets(train))))
    return _restricted_item_cf(train, holdout, similar)[1]


def item_cf_cosine_lsh_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error histogram and RMSE of item-based prediction restricted to cosine-search pairs."""
    return evaluate_predictions(read_holdout(spark, data_dir), item_cf_cosine_lsh_prediction(spark, data_dir))
