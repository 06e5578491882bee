"""DuckDB SQL for metrics, voting and blending over saved predictions."""

from cardscope.plans.feature_table_sql import LABELS
from cardscope.plans.purchases_sql import CARDS, render_each

_MODELS = ["m1", "m2", "m3"]
_TASKS = ["all", "normal", "outlier"]
_PREDICTIONS = "(SELECT DISTINCT * FROM base_predictions)"
_ALIGNED_PREDICTIONS = f"""(
    SELECT task, card_id, {render_each("any_value(prediction) FILTER (model = '{0}') AS {0}", _MODELS)}
    FROM base_predictions GROUP BY task, card_id
)"""
_TEMPLATE_PREDICTIONS = f"""(
    SELECT t.card_id, m1, m2, m3 FROM score_template t LEFT JOIN {_ALIGNED_PREDICTIONS} a ON a.card_id = t.card_id AND task = 'all'
)"""

STORED_PREDICTIONS = f"""
SELECT task, card_id, split, m1, m2, m3, m1 + m2 + m3 IS NOT NULL AS complete
FROM {_ALIGNED_PREDICTIONS} LEFT JOIN {CARDS} USING (card_id)
"""

FOLD_METRICS = f"""
WITH losses AS (
    SELECT model, task, fold,
        if(task = 'outlier', -ln(least(greatest(if(label = 1, prediction, 1 - prediction), 1e-15), 1)),
            pow(label - prediction, 2)) AS loss,
        if(task = 'outlier', 1, 0.5) AS root
    FROM {_PREDICTIONS} JOIN {LABELS} USING (task, card_id)
    WHERE label IS NOT NULL AND fold IS NOT NULL AND prediction IS NOT NULL
)
SELECT model, task, fold, if(task = 'outlier', 'log_loss', 'rmse') AS metric, cards, score,
    avg(score) OVER folds AS cv_mean, stddev_pop(score) OVER folds AS cv_std, overall_score
FROM (SELECT model, task, fold, count(*) AS cards, pow(avg(loss), max(root)) AS score FROM losses GROUP BY ALL)
JOIN (SELECT model, task, pow(avg(loss), max(root)) AS overall_score FROM losses GROUP BY ALL) USING (model, task)
WINDOW folds AS (PARTITION BY model, task)
"""

PREDICTION_CORRELATIONS = f"""
WITH tested AS (SELECT * FROM {_PREDICTIONS} SEMI JOIN test_cards USING (card_id) WHERE prediction IS NOT NULL),
paired AS (
    SELECT task, a.model AS model_a, b.model AS model_b, a.prediction AS x, b.prediction AS y
    FROM tested a JOIN tested b USING (task, card_id)
), wanted AS (
    SELECT *, unnest({_MODELS}) AS model_b
    FROM (SELECT *, unnest({_MODELS}) AS model_a FROM (SELECT unnest({_TASKS}) AS task))
)
SELECT task, model_a, model_b, count(x) AS cards,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM wanted LEFT JOIN paired USING (task, model_a, model_b) GROUP BY task, model_a, model_b
"""

VOTES = f"SELECT *, (m1 + m2 + m3) / 3 AS mean_score, 0.2 * m1 + 0.3 * m2 + 0.5 * m3 AS weighted_score FROM {_TEMPLATE_PREDICTIONS}"

ERROR_WEIGHTED_BLEND = f"""
WITH errors AS (
    SELECT model, sqrt(avg(pow(prediction - target, 2))) AS error
    FROM {_PREDICTIONS} JOIN train_cards USING (card_id)
    WHERE task = 'all' AND model IN {_MODELS} AND prediction IS NOT NULL GROUP BY model
), weights AS (
    SELECT model, if(count(*) OVER () = 3, merit / sum(merit) OVER (), NULL) AS weight
    FROM (SELECT *, if(min(error) OVER () = 0, CAST(error = 0 AS INTEGER), 1 / nullif(error, 0)) AS merit FROM errors)
)
SELECT card_id, weight_m1, weight_m2, weight_m3, weight_m1 * m1 + weight_m2 * m2 + weight_m3 * m3 AS target
FROM (SELECT *, {render_each("(SELECT weight FROM weights WHERE model = '{0}') AS weight_{0}", _MODELS)} FROM {_TEMPLATE_PREDICTIONS})
"""

OUTLIER_MIXTURES = f"""
SELECT card_id, model,
    CASE WHEN of_outlier < 0 THEN 0 WHEN of_outlier > 1 THEN 1 ELSE of_outlier END AS outlier_probability,
    -33.219281e0 * outlier_probability + (1 - outlier_probability) * of_normal AS mixture_score,
    0.5 * mixture_score + 0.5 * of_all AS final_score
FROM (
    SELECT card_id, model, {render_each("any_value(prediction) FILTER (task = '{0}') AS of_{0}", _TASKS)}
    FROM (SELECT card_id, unnest({_MODELS}) AS model FROM score_template)
    LEFT JOIN base_predictions USING (card_id, model)
    GROUP BY card_id, model
)
"""
