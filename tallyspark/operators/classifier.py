"""Merchant category classifier: learn categories from the ledger's own categorised rows and
predict them for statement lines that the merchant lookup does not know.

The model is a Spark ML pipeline: the merchant text is cut into word tokens and character
trigrams, hashed into a fixed-width feature vector (so the vocabulary never has to be
collected, and the model that every task holds stays at labels x 2 x width weights), weighted
by IDF and fed to a multinomial Naive Bayes model. Training is one pass of aggregations over
the distributed rows; prediction is a map over the lines.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import strip_ws

LABEL_SEPARATOR = " > "


def merchant_text(c: Column) -> Column:
    """Lower-cased merchant text with digits and punctuation reduced to spaces."""
    return F.trim(F.regexp_replace(F.lower(c), r"[^\p{L}]+", " "))


def training_rows(ledger: DataFrame) -> DataFrame:
    """Live ledger rows with a category pair, as (text, label); the catch-all General is left out."""
    r = ledger.where(
        F.col("deleted_at").isNull() & F.col("category").isNotNull() & F.col("subcategory").isNotNull() & (F.col("subcategory") != "General")
    )
    return r.select(
        merchant_text(F.coalesce(F.col("merchant"), F.col("description"))).alias("text"),
        F.concat(strip_ws(F.col("category")), F.lit(LABEL_SEPARATOR), strip_ws(F.col("subcategory"))).alias("label_text"),
    ).where(F.length("text") > 0)


def build_pipeline(num_features: int = 1 << 14, smoothing: float = 0.5) -> Pipeline:
    tokens = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\s+", minTokenLength=2)
    chars = RegexTokenizer(inputCol="text", outputCol="chars", pattern="", minTokenLength=1)
    trigrams = NGram(n=3, inputCol="chars", outputCol="trigrams")
    tf_words = HashingTF(inputCol="words", outputCol="tf_words", numFeatures=num_features)
    tf_tri = HashingTF(inputCol="trigrams", outputCol="tf_tri", numFeatures=num_features)
    idf_words = IDF(inputCol="tf_words", outputCol="f_words")
    idf_tri = IDF(inputCol="tf_tri", outputCol="f_tri")
    features = VectorAssembler(inputCols=["f_words", "f_tri"], outputCol="features")
    label = StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="keep")
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial")
    return Pipeline(stages=[tokens, chars, trigrams, tf_words, tf_tri, idf_words, idf_tri, features, label, nb])


def train(ledger: DataFrame) -> PipelineModel:
    return build_pipeline().fit(training_rows(ledger))


def predict(model: PipelineModel, rows: DataFrame, text_col: str = "merchant") -> DataFrame:
    """Adds predicted ``category``, ``subcategory`` and ``probability`` (of the chosen label)."""
    labels = model.stages[-2].labels
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)
    scored = to_text.transform(model.transform(rows.withColumn("text", merchant_text(F.col(text_col)))))
    parts = F.split(F.col("predicted_label"), LABEL_SEPARATOR, 2)
    return scored.select(
        *rows.columns,
        F.get(parts, 0).alias("category"),
        F.get(parts, 1).alias("subcategory"),
        F.array_max(vector_to_array(F.col("probability"))).alias("probability"),
    )
