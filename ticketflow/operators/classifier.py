"""A cheap text baseline to set against the language model.

A Spark ML pipeline learns the category from ticket text alone: tokens and
word bigrams are hashed into a fixed-width vector (so the feature space does
not grow with the vocabulary), weighted by inverse document frequency, and
fed to multinomial naive Bayes. Training rows are featurized once and kept
while the IDF weights and the class model are fitted. Training and prediction
are distributed; only the fitted model (classes x features weights) lives on
the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    IDFModel,
    IndexToString,
    NGram,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.operators.parallelism import spread

NUM_FEATURES = 1 << 16
INTERNAL = ("_label", "_tokens", "_bigrams", "_tf1", "_tf2", "_tf", "_features", "_pred", "rawPrediction",
            "probability")


@dataclass
class TextClassifier:
    """The fitted stages: featurizer (with label index), IDF weights, class model."""

    featurizer: PipelineModel
    idf: IDFModel
    model: NaiveBayesModel

    @property
    def labels(self) -> list[str]:
        return list(self.featurizer.stages[0].labels)


def _featurizer(text_col: str, label_col: str) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol=label_col, outputCol="_label", handleInvalid="skip"),
            RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            NGram(n=2, inputCol="_tokens", outputCol="_bigrams"),
            HashingTF(inputCol="_tokens", outputCol="_tf1", numFeatures=NUM_FEATURES),
            HashingTF(inputCol="_bigrams", outputCol="_tf2", numFeatures=NUM_FEATURES),
            VectorAssembler(inputCols=["_tf1", "_tf2"], outputCol="_tf"),
        ]
    )


def fit_text_classifier(
    train: DataFrame, text_col: str = "text", label_col: str = "true_category", smoothing: float = 1.0
) -> TextClassifier:
    """Fit the hashed bag-of-words naive Bayes classifier on labelled rows."""
    rows = spread(train.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull()))
    featurizer = _featurizer(text_col, label_col).fit(rows)
    features = featurizer.transform(rows).select("_label", "_tf").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        idf = IDF(inputCol="_tf", outputCol="_features", minDocFreq=2).fit(features)
        model = NaiveBayes(
            featuresCol="_features", labelCol="_label", predictionCol="_pred", smoothing=smoothing,
            modelType="multinomial",
        ).fit(idf.transform(features))
    finally:
        features.unpersist()
    return TextClassifier(featurizer, idf, model)


def predict_categories(classifier: TextClassifier, rows: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``pred_category``, one of the categories seen in training."""
    filled = spread(rows).withColumn(text_col, F.coalesce(F.col(text_col), F.lit("")))
    # The featurizer's label index skips rows whose label it has not seen; predict from text alone.
    text_stages = PipelineModel(stages=classifier.featurizer.stages[1:])
    scored = classifier.model.transform(classifier.idf.transform(text_stages.transform(filled)))
    named = IndexToString(inputCol="_pred", outputCol="pred_category", labels=classifier.labels).transform(scored)
    return named.drop(*INTERNAL)


def holdout_split(tickets: DataFrame, modulus: int = 5) -> tuple[DataFrame, DataFrame]:
    """Training rows (``id % modulus != 0``) and held-out rows (``id % modulus == 0``)."""
    held = F.col("id") % F.lit(modulus) == 0
    return tickets.where(~held), tickets.where(held)


def text_baseline(tickets: DataFrame) -> DataFrame:
    """Train on the training split and predict the held-out split: ``id, true_category, pred_category``."""
    train, held = holdout_split(tickets)
    classifier = fit_text_classifier(train)
    return predict_categories(classifier, held.select("id", "text", "true_category")).select(
        "id", "true_category", "pred_category"
    )
