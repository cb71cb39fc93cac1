"""Train and save a logistic regression model, then score with the saved model."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.models.quality import Evaluated, area_under_roc, report
from hopgraph.plans.materialize import materialize

_NO_EVIDENCE_SCORE = 0.5


def fit_and_score(
    examples: DataFrame, feature_cols: Sequence[str], output_dir: str
) -> Evaluated:
    """Fit a classifier and replace each example's ``feature_cols`` with a ``score`` from 0 to 1.

    The model is trained on rows that have a non-null boolean ``label`` and are not ``held_out``,
    and is saved to ``<output_dir>/model``. If there are no such rows, no model is trained and every
    score is 0.5.
    """
    dataset = materialize(examples, active="label IS NOT NULL AND NOT held_out")
    if dataset.active.rows:
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        regression = LogisticRegression(
            regParam=1e-3, maxIter=30, tol=1e-4, family="binomial"
        )
        train_df = dataset.active.df.withColumn("label", F.col("label").cast("double"))
        Pipeline(stages=[assembler, regression]).fit(train_df).save(
            f"{output_dir}/model"
        )
        scored = score_with(f"{output_dir}/model", dataset.df)
    else:
        scored = dataset.df.withColumn("score", F.lit(_NO_EVIDENCE_SCORE))
    auc = area_under_roc(scored.where("held_out AND label IS NOT NULL"))
    return report(scored.drop(*feature_cols), output_dir, held_out_auc=auc)


def score_with(model_dir: str, examples: DataFrame) -> DataFrame:
    """Add a ``score`` column with the saved model's positive-class probability."""
    predictions = PipelineModel.load(model_dir).transform(examples)
    return predictions.select(
        *examples.columns, vector_to_array("probability")[1].alias("score")
    )
