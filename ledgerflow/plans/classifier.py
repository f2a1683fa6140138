"""A fraud classifier on the card-fraud file, trained and scored with Spark ML."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators.numbering import global_row_number

FEATURES = schemas.FRAUD_FEATURES + ["Amount"]
TEST_EVERY = 5


def split(fraud: DataFrame, **numbering) -> DataFrame:
    """Rows numbered from 1 by Time, V1..V28, Amount, Class; every fifth is a test row."""
    numbered = global_row_number(fraud, schemas.FRAUD_COLUMNS, name="linha", **numbering)
    return numbered.withColumn("teste", F.col("linha") % TEST_EVERY == 0)


def train(training: DataFrame) -> PipelineModel:
    """Logistic regression on standardised features, classes weighted to balance."""
    rate = training.agg(F.avg(F.col("Class").cast("double"))).first()[0] or 0.0
    w1 = 0.5 / rate if rate > 0 else 1.0
    w0 = 0.5 / (1 - rate) if rate < 1 else 1.0
    weighted = training.withColumn(
        "_w", F.when(F.col("Class") == 1, F.lit(w1)).otherwise(F.lit(w0))
    ).withColumn("label", F.col("Class").cast("double"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", weightCol="_w", maxIter=100, regParam=0.001),
        ]
    )
    return pipeline.fit(weighted)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``(linha, classe, prob)``: the fraud probability of each row."""
    scored = model.transform(rows)
    return scored.select(
        "linha",
        F.col("Class").alias("classe"),
        vector_to_array("probability")[1].alias("prob"),
    )


def auc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``prob`` against ``classe``."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="prob", labelCol="_label", metricName="areaUnderROC", numBins=0)
    return evaluator.evaluate(scored.withColumn("_label", F.col("classe").cast("double")))
