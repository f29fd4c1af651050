"""SQL statements of the rating-prediction results, over the tables ratings and
rating_holdout. Each constant is a complete query; shared steps are written
once as common table expressions and combined below."""

# Training split: latest row per (user, item) by ts then rating, held-out
# pairs removed, r = rating - 3; per-user count, sum and means; targets are
# the distinct held-out pairs.
TRAINING_CTES = """
latest AS (
  SELECT user_id, item_id, rating, ts FROM (
    SELECT user_id, item_id, rating, ts,
           row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) AS rn
    FROM ratings) WHERE rn = 1),
train AS (
  SELECT l.user_id, l.item_id, l.rating, l.ts, l.rating - 3 AS r FROM latest l
  WHERE NOT EXISTS (SELECT 1 FROM rating_holdout h WHERE h.user_id = l.user_id AND h.item_id = l.item_id)),
user_stats AS (
  SELECT user_id, count(*) AS n, sum(r)::BIGINT AS total,
         (sum(r) // count(*))::BIGINT AS mean_trunc, sum(r) / count(*) AS mean_exact
  FROM train GROUP BY user_id),
targets AS (SELECT DISTINCT user_id, item_id FROM rating_holdout)
"""

# Two-pass Pearson weights with truncated integer means over co-rated items
# (users) and common raters (items); only non-zero weights.
USER_WEIGHT_CTES = """
co_u AS (SELECT a.user_id AS ua, b.user_id AS ub, a.r AS ra, b.r AS rb
         FROM train a JOIN train b ON a.item_id = b.item_id AND a.user_id < b.user_id),
mu AS (SELECT ua, ub, count(*) AS n, sum(ra) // count(*) AS ma, sum(rb) // count(*) AS mb
       FROM co_u GROUP BY ua, ub HAVING count(*) >= 2),
du AS (SELECT c.ua, c.ub, any_value(m.n) AS n,
              sum((c.ra - m.ma) * (c.rb - m.mb)) AS num,
              sum((c.ra - m.ma) * (c.ra - m.ma)) AS dx,
              sum((c.rb - m.mb) * (c.rb - m.mb)) AS dy
       FROM co_u c JOIN mu m ON c.ua = m.ua AND c.ub = m.ub GROUP BY c.ua, c.ub),
user_w AS (SELECT ua AS user_a, ub AS user_b, n AS n_common, num / (sqrt(dx) * sqrt(dy)) AS weight
           FROM du WHERE num <> 0)
"""

ITEM_WEIGHT_CTES = """
co_i AS (SELECT a.item_id AS ia, b.item_id AS ib, a.r AS ra, b.r AS rb
         FROM train a JOIN train b ON a.user_id = b.user_id AND a.item_id < b.item_id),
mi AS (SELECT ia, ib, count(*) AS n, sum(ra) // count(*) AS ma, sum(rb) // count(*) AS mb
       FROM co_i GROUP BY ia, ib HAVING count(*) >= 2),
di AS (SELECT c.ia, c.ib, any_value(m.n) AS n,
              sum((c.ra - m.ma) * (c.rb - m.mb)) AS num,
              sum((c.ra - m.ma) * (c.ra - m.ma)) AS dx,
              sum((c.rb - m.mb) * (c.rb - m.mb)) AS dy
       FROM co_i c JOIN mi m ON c.ia = m.ia AND c.ib = m.ib GROUP BY c.ia, c.ib),
item_w AS (SELECT ia AS item_a, ib AS item_b, n AS n_common, num / (sqrt(dx) * sqrt(dy)) AS weight
           FROM di WHERE num <> 0)
"""

# Textbook sample correlation from exact integer sums.
USER_WEIGHT_EXACT_CTES = """
co_ux AS (SELECT a.user_id AS ua, b.user_id AS ub, a.r AS ra, b.r AS rb
          FROM train a JOIN train b ON a.item_id = b.item_id AND a.user_id < b.user_id),
su AS (SELECT ua, ub, count(*) AS n, sum(ra) AS sa, sum(rb) AS sb, sum(ra * ra) AS saa,
              sum(rb * rb) AS sbb, sum(ra * rb) AS sab
       FROM co_ux GROUP BY ua, ub HAVING count(*) >= 2),
user_wx AS (SELECT ua AS user_a, ub AS user_b, n AS n_common,
                   (n * sab - sa * sb) / (sqrt(n * saa - sa * sa) * sqrt(n * sbb - sb * sb)) AS weight
            FROM su WHERE n * sab - sa * sb <> 0)
"""

ITEM_WEIGHT_EXACT_CTES = """
co_ix AS (SELECT a.item_id AS ia, b.item_id AS ib, a.r AS ra, b.r AS rb
          FROM train a JOIN train b ON a.user_id = b.user_id AND a.item_id < b.item_id),
si AS (SELECT ia, ib, count(*) AS n, sum(ra) AS sa, sum(rb) AS sb, sum(ra * ra) AS saa,
              sum(rb * rb) AS sbb, sum(ra * rb) AS sab
       FROM co_ix GROUP BY ia, ib HAVING count(*) >= 2),
item_wx AS (SELECT ia AS item_a, ib AS item_b, n AS n_common,
                   (n * sab - sa * sb) / (sqrt(n * saa - sa * sa) * sqrt(n * sbb - sb * sb)) AS weight
            FROM si WHERE n * sab - sa * sb <> 0)
"""


def _ranked(name: str, cand: str) -> str:
    return f"""
{name} AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY round(weight, 9) DESC, neighbor ASC) AS rank
  FROM {cand}) WHERE rank <= 3)"""


def user_neighbor_ctes(weights: str) -> str:
    return f"""
uw2 AS (SELECT user_a AS x, user_b AS y, weight FROM {weights}
        UNION ALL SELECT user_b, user_a, weight FROM {weights}),
ucand AS (SELECT t.user_id, t.item_id, tr.user_id AS neighbor, w.weight, tr.r AS r_n
          FROM targets t JOIN train tr ON tr.item_id = t.item_id AND tr.user_id <> t.user_id
          JOIN uw2 w ON w.x = t.user_id AND w.y = tr.user_id),""" + _ranked("utop", "ucand")


def item_neighbor_ctes(weights: str, allowed: str | None = None) -> str:
    restrict = ""
    if allowed:
        restrict = f"""
          JOIN (SELECT item_a AS x, item_b AS y FROM {allowed} UNION SELECT item_b, item_a FROM {allowed}) s
            ON s.x = t.item_id AND s.y = tr.item_id"""
    return f"""
iw2 AS (SELECT item_a AS x, item_b AS y, weight FROM {weights}
        UNION ALL SELECT item_b, item_a, weight FROM {weights}),
icand AS (SELECT t.user_id, t.item_id, tr.item_id AS neighbor, w.weight, tr.r AS r_n
          FROM targets t JOIN train tr ON tr.user_id = t.user_id AND tr.item_id <> t.item_id{restrict}
          JOIN iw2 w ON w.x = t.item_id AND w.y = tr.item_id),""" + _ranked("itop", "icand")


USER_CF_PREDICTION_CTES = """
usum AS (SELECT u.user_id, u.item_id,
                sum(u.weight * (u.r_n - ((s.total - u.r_n) // s.n))) AS num, sum(abs(u.weight)) AS den
         FROM utop u JOIN user_stats s ON s.user_id = u.neighbor GROUP BY u.user_id, u.item_id),
pred AS (SELECT t.user_id, t.item_id, 3 + coalesce(s.mean_trunc, 0) + coalesce(p.num / p.den, 0) AS prediction
         FROM targets t LEFT JOIN usum p ON p.user_id = t.user_id AND p.item_id = t.item_id
         LEFT JOIN user_stats s ON s.user_id = t.user_id)
"""

USER_CF_EXACT_PREDICTION_CTES = """
usum AS (SELECT u.user_id, u.item_id,
                sum(u.weight * (u.r_n - (CASE WHEN s.n > 1 THEN (s.total - u.r_n) / (s.n - 1) ELSE 0 END))) AS num,
                sum(abs(u.weight)) AS den
         FROM utop u JOIN user_stats s ON s.user_id = u.neighbor GROUP BY u.user_id, u.item_id),
pred AS (SELECT t.user_id, t.item_id, 3 + coalesce(s.mean_exact, 0) + coalesce(p.num / p.den, 0) AS prediction
         FROM targets t LEFT JOIN usum p ON p.user_id = t.user_id AND p.item_id = t.item_id
         LEFT JOIN user_stats s ON s.user_id = t.user_id)
"""


def item_cf_prediction_ctes(mean: str = "mean_trunc") -> str:
    return f"""
isum AS (SELECT user_id, item_id, sum(weight * r_n) AS num, sum(abs(weight)) AS den
         FROM itop GROUP BY user_id, item_id),
pred AS (SELECT t.user_id, t.item_id,
                CASE WHEN p.den IS NOT NULL THEN 3 + p.num / p.den ELSE 3 + coalesce(s.{mean}, 0) END AS prediction
         FROM targets t LEFT JOIN isum p ON p.user_id = t.user_id AND p.item_id = t.item_id
         LEFT JOIN user_stats s ON s.user_id = t.user_id)
"""


# Five-bucket histogram and RMSE over distinct holdout rows that have a
# prediction in the CTE named pred.
ACCURACY_SELECT = """
, scored AS (SELECT abs(round(p.prediction, 6) - h.rating) AS e
            FROM (SELECT DISTINCT user_id, item_id, rating FROM rating_holdout) h
            JOIN pred p ON p.user_id = h.user_id AND p.item_id = h.item_id),
buckets AS (SELECT * FROM (VALUES (0, '>=0 and <1'), (1, '>=1 and <2'), (2, '>=2 and <3'),
                                  (3, '>=3 and <4'), (4, '>=4')) AS b(k, bucket))
SELECT b.bucket,
       (SELECT count(*) FROM scored WHERE least(floor(e), 4) = b.k) AS n,
       (SELECT count(*) FROM scored) AS scored,
       (SELECT sqrt(avg(e * e)) FROM scored) AS rmse
FROM buckets b
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip().rstrip(",") for c in ctes)


TRAINING_RATINGS_SQL = _with(TRAINING_CTES) + "\nSELECT user_id, item_id, rating, ts, r FROM train"

USER_CENTERED_MEANS_SQL = _with(TRAINING_CTES) + "\nSELECT user_id, n, total, mean_trunc, mean_exact FROM user_stats"

NEIGHBOR_LOO_MEANS_SQL = _with(TRAINING_CTES) + """
SELECT t.user_id, t.item_id, ((s.total - t.r) // s.n)::BIGINT AS loo_trunc,
       CASE WHEN s.n > 1 THEN (s.total - t.r) / (s.n - 1) END AS loo_exact
FROM train t JOIN user_stats s ON s.user_id = t.user_id"""

USER_RATING_PROFILES_SQL = _with(TRAINING_CTES) + """
SELECT user_id, map_from_entries(list(struct_pack(k := item_id, v := r) ORDER BY item_id)) AS ratings,
       count(*) AS n, sum(r)::BIGINT AS total
FROM train GROUP BY user_id"""

ITEM_RATING_PROFILES_SQL = _with(TRAINING_CTES) + """
SELECT item_id, map_from_entries(list(struct_pack(k := user_id, v := r) ORDER BY user_id)) AS ratings,
       count(*) AS n, sum(r)::BIGINT AS total
FROM train GROUP BY item_id"""

HOLDOUT_COLD_PAIRS_SQL = _with(TRAINING_CTES) + """
SELECT * FROM (
  SELECT t.user_id, t.item_id,
         t.user_id IN (SELECT user_id FROM train) AS user_seen,
         t.item_id IN (SELECT item_id FROM train) AS item_seen
  FROM targets t) WHERE NOT user_seen OR NOT item_seen"""

USER_PEARSON_WEIGHTS_SQL = _with(TRAINING_CTES, USER_WEIGHT_CTES) + "\nSELECT * FROM user_w"
ITEM_PEARSON_WEIGHTS_SQL = _with(TRAINING_CTES, ITEM_WEIGHT_CTES) + "\nSELECT * FROM item_w"
USER_PEARSON_WEIGHTS_EXACT_SQL = _with(TRAINING_CTES, USER_WEIGHT_EXACT_CTES) + "\nSELECT * FROM user_wx"

TOP_USER_NEIGHBORS_SQL = _with(TRAINING_CTES, USER_WEIGHT_CTES, user_neighbor_ctes("user_w")) + (
    "\nSELECT user_id, item_id, neighbor, weight, rank FROM utop"
)
TOP_ITEM_NEIGHBORS_SQL = _with(TRAINING_CTES, ITEM_WEIGHT_CTES, item_neighbor_ctes("item_w")) + (
    "\nSELECT user_id, item_id, neighbor, weight, rank FROM itop"
)

_USER_CF = _with(TRAINING_CTES, USER_WEIGHT_CTES, user_neighbor_ctes("user_w"), USER_CF_PREDICTION_CTES)
_USER_CF_EXACT = _with(
    TRAINING_CTES, USER_WEIGHT_EXACT_CTES, user_neighbor_ctes("user_wx"), USER_CF_EXACT_PREDICTION_CTES
)
_ITEM_CF = _with(TRAINING_CTES, ITEM_WEIGHT_CTES, item_neighbor_ctes("item_w"), item_cf_prediction_ctes())
_ITEM_CF_EXACT = _with(
    TRAINING_CTES, ITEM_WEIGHT_EXACT_CTES, item_neighbor_ctes("item_wx"), item_cf_prediction_ctes("mean_exact")
)
_USER_MEAN = _with(
    TRAINING_CTES,
    """pred AS (SELECT t.user_id, t.item_id, 3 + coalesce(s.mean_trunc, 0) AS prediction
                FROM targets t LEFT JOIN user_stats s ON s.user_id = t.user_id)""",
)
_GLOBAL_MEAN = _with(
    TRAINING_CTES,
    """raw_train AS (SELECT rating FROM ratings r WHERE NOT EXISTS (
           SELECT 1 FROM rating_holdout h WHERE h.user_id = r.user_id AND h.item_id = r.item_id)),
       pred AS (SELECT t.user_id, t.item_id, (SELECT avg(rating) FROM raw_train) AS prediction FROM targets t)""",
)

SELECT_PREDICTIONS = "\nSELECT user_id, item_id, prediction FROM pred"

USER_CF_PREDICTIONS_SQL = _USER_CF + SELECT_PREDICTIONS
USER_CF_EXACT_PREDICTIONS_SQL = _USER_CF_EXACT + SELECT_PREDICTIONS
ITEM_CF_PREDICTIONS_SQL = _ITEM_CF + SELECT_PREDICTIONS
ITEM_CF_EXACT_PREDICTIONS_SQL = _ITEM_CF_EXACT + SELECT_PREDICTIONS

USER_CF_ACCURACY_SQL = _USER_CF + ACCURACY_SELECT
ITEM_CF_ACCURACY_SQL = _ITEM_CF + ACCURACY_SELECT
USER_MEAN_BASELINE_ACCURACY_SQL = _USER_MEAN + ACCURACY_SELECT
GLOBAL_MEAN_BASELINE_ACCURACY_SQL = _GLOBAL_MEAN + ACCURACY_SELECT
