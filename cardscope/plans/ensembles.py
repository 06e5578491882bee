"""Jobs that evaluate and compare saved predictions, and ensemble them by voting, blending or stacking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from cardscope.learning import blending
from cardscope.learning.metrics import fold_scores, overall_scores
from cardscope.learning.stacking import StackingModel
from cardscope.learning.tasks import ALL, NORMAL, TASKS, join_labels
from cardscope.operators.bounded import collect_pivot_levels, create_local_table
from cardscope.operators.relational import alias_columns, union_all
from cardscope.runtime.concurrency import map_concurrently, run_concurrently
from cardscope.runtime.scratch import materialize
from cardscope.sources.prediction_store import PredictionStore
from cardscope.sources.tables import read_cards, read_table, read_submission_template
from cardscope.sources.workspace import Workspace

MODELS = ("m1", "m2", "m3")


def _read_predictions(
    spark: SparkSession, data_dir: str, tasks: Sequence[str] = TASKS
) -> DataFrame:
    return read_table(spark, data_dir, "base_predictions").where(
        col("task").isin(*tasks)
    )


def _read_aligned(
    spark: SparkSession, data_dir: str, tasks: Sequence[str] = TASKS
) -> DataFrame:
    return blending.side_by_side(_read_predictions(spark, data_dir, tasks), MODELS)


def _read_labelled(
    spark: SparkSession, data_dir: str, tasks: Sequence[str] = TASKS
) -> DataFrame:
    return join_labels(
        _read_predictions(spark, data_dir, tasks).distinct(),
        read_cards(spark, data_dir, "train"),
    )


def _read_template_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_submission_template(spark, data_dir).join(
        _read_aligned(spark, data_dir, [ALL]).drop("task"), "card_id", "left"
    )


def prediction_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the base predictions per model and task, and reload them with one column per model for stacking.

    The first model's main task is saved a second time to simulate retraining, which overwrites only its rows.
    """
    store = PredictionStore(Workspace(spark, output_dir), "delivered_predictions")
    base_predictions = read_table(spark, data_dir, "base_predictions")

    def save_predictions(model_and_task: Sequence[str]) -> None:
        model, task = model_and_task
        predictions = base_predictions.where(
            (col("model") == model) & (col("task") == task)
        )
        store.save(model, task, predictions.distinct())

    map_concurrently(
        spark,
        save_predictions,
        collect_pivot_levels(
            base_predictions.select("model", "task"), "the prediction store"
        ),
    )
    save_predictions((MODELS[0], ALL))
    aligned = blending.side_by_side(store.load(), MODELS)
    return aligned.join(read_cards(spark, data_dir), "card_id", "left").select(
        "task",
        "card_id",
        "split",
        *MODELS,
        blending.mean_of(MODELS).isNotNull().alias("complete"),
    )


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold RMSE or log loss per fold, with each model's mean, standard deviation and overall error."""
    return fold_scores(_read_labelled(spark, data_dir))


def prediction_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the models' test predictions; less correlated models gain more from blending."""
    aligned = _read_aligned(spark, data_dir).join(
        read_cards(spark, data_dir, "test"), "card_id", "left_semi"
    )
    return blending.pairwise_correlations(aligned, MODELS, TASKS)


def vote_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weights: Sequence[float] = blending.VOTE_WEIGHTS,
) -> DataFrame:
    """Write the simple and weighted averages of the three models for every card in the submission template."""
    workspace = Workspace(spark, output_dir)
    scores = workspace.write(
        "votes",
        _read_template_predictions(spark, data_dir).withColumns(
            blending.votes(MODELS, weights)
        ),
    )
    workspace.write_scores(
        scores, vote_mean="mean_score", vote_weighted="weighted_score"
    )
    return scores


def blend_by_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the models with weights inversely proportional to their out-of-fold RMSE."""
    labelled = _read_labelled(spark, data_dir, [ALL]).where(col("model").isin(*MODELS))
    errors = {
        row.model: row.score
        for row in overall_scores(labelled, ["model", "task"]).collect()
    }
    weights = blending.inverse_error_weights(
        {model: errors.get(model) for model in MODELS}
    )
    return _read_template_predictions(spark, data_dir).select(
        "card_id",
        *(
            lit(weight).cast("double").alias(f"weight_{model}")
            for model, weight in weights.items()
        ),
        blending.weighted_sum(weights).alias("target"),
    )


def blend_outlier_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, weight the outlier value and normal score by outlier probability, then average with the main-task score."""
    join_keys = ["card_id", "model"]
    card_model_pairs = read_submission_template(spark, data_dir).withColumn(
        "model", explode(lit(list(MODELS)))
    )
    task_predictions = blending.line_up(
        _read_predictions(spark, data_dir), join_keys, "task", TASKS
    )
    return card_model_pairs.join(task_predictions, join_keys, "left").select(
        *join_keys, *alias_columns(blending.outlier_mixture())
    )


def stack_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stacking model's intercept and weights for every task, repeat and held-out fold."""
    labelled = join_labels(
        _read_aligned(spark, data_dir), read_cards(spark, data_dir, "train")
    )
    fits = [
        (*metadata, *weights)
        for *metadata, weights in StackingModel.fit(labelled, MODELS).fits
    ]
    weight_columns = ", ".join(f"weight_{model} double" for model in MODELS)
    schema = f"task string, repeat_no int, fold int, cards bigint, intercept double, {weight_columns}"
    return create_local_table(spark, fits, schema)


def report_stack_errors(
    workspace: Workspace, stacker: StackingModel, labelled: DataFrame
) -> float | None:
    """Report each task's out-of-fold error, and return the RMSE on the main task."""
    errors = {
        row.task: row.asDict()
        for row in overall_scores(stacker.out_of_fold(labelled), ["task"]).collect()
    }
    workspace.report("stack_errors", errors)
    return errors[ALL]["score"] if ALL in errors else None


def stack_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return unclipped stacked predictions per task: out-of-fold for train cards, the mean of all fits for test cards."""
    workspace = Workspace(spark, output_dir)
    labelled = materialize(
        join_labels(
            _read_aligned(spark, data_dir).dropna(), read_cards(spark, data_dir)
        )
    )
    train, test = (labelled.where(col("split") == split) for split in ("train", "test"))
    stacker = StackingModel.fit(train, MODELS)
    report_stack_errors(workspace, stacker, train)
    workspace.write_scores(
        stacker.averaged(test.where(col("task") == ALL)), stack="prediction"
    )
    stacked = union_all([stacker.out_of_fold(train), stacker.averaged(test)])
    return stacked.select("task", "card_id", "split", "label", "prediction")


def write_final_scores(
    workspace: Workspace,
    stacker: StackingModel,
    aligned: DataFrame,
    template: DataFrame,
) -> DataFrame:
    """Store the mean, stacked, mixture and final scores for every template card, and write a submission file per score."""
    predictions = stacker.averaged(template.join(aligned, "card_id", "left"))
    task_predictions = predictions.groupBy("card_id").agg(
        F.max(when(col("task") == ALL, blending.mean_of(stacker.models))).alias(
            "mean_score"
        ),
        *(
            F.max(when(col("task") == task, col("prediction"))).alias(task)
            for task in TASKS
        ),
    )
    score_columns = {
        "stack_score": col(ALL),
        "normal_score": col(NORMAL),
    } | blending.outlier_mixture()
    scores = workspace.write(
        "final_scores",
        task_predictions.select("card_id", "mean_score", *alias_columns(score_columns)),
    )
    workspace.write_scores(
        scores,
        mean="mean_score",
        stack="stack_score",
        mixture="mixture_score",
        final="final_score",
    )
    return scores


def ensemble_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine saved predictions into four submission files: simple average, stacking, outlier mixture and final blend."""
    workspace = Workspace(spark, output_dir)
    aligned = materialize(_read_aligned(spark, data_dir))
    labelled = join_labels(aligned, read_cards(spark, data_dir, "train"))
    stacker = StackingModel.fit(labelled, MODELS)
    scores, _ = run_concurrently(
        spark,
        lambda: write_final_scores(
            workspace, stacker, aligned, read_submission_template(spark, data_dir)
        ),
        lambda: report_stack_errors(workspace, stacker, labelled),
    )
    return scores.select(
        "card_id", "mean_score", "stack_score", "mixture_score", "final_score"
    )
