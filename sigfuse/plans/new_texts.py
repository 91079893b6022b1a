"""Learn incident types from past signal texts and classify new ones with what was stored.

``learn_types`` fits an encoder and a classifier and stores both;
``classify_texts`` loads them, so new texts are classified without fitting
anything again, in this session or a later one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, Normalizer, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigfuse import schemas
from sigfuse.functions.text import has_text
from sigfuse.operators.encode import plugin_encoder
from sigfuse.session import new_work_dir
from sigfuse.sources import signals as S

DEFAULT_CUTOFF = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
FEATURES = 1 << 15

_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
#: A run of letters and digits; scripts written without spaces give one word for each character.
WORD = rf"[{_UNSPACED}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED}]]+"


def words(text: Column) -> Column:
    """All words of a text in any script, lower-cased."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _features(texts: DataFrame, model_dir: str, encoder: Callable | None) -> DataFrame:
    if encoder:
        encoded = plugin_encoder(texts, encoder, schemas.VECTOR_DIM)
        vector = array_to_vector(F.transform("embedding", lambda x: x.cast("double")))
        return texts.join(encoded.select("id", vector.alias("features")), "id")
    return PipelineModel.load(f"{model_dir}/encoder").transform(texts.withColumn("words", words(F.col("text"))))


def learn_types(history: DataFrame, model_dir: str, encoder: Callable | None = None, penalty: float = 1e-4) -> None:
    """Fit encoder and classifier to ``history`` (id, text, label) and store them in ``model_dir``.

    The classifier is stored with its class list.  ``encoder`` is a factory as
    in ``plugin_encoder`` and replaces the built-in encoder, weighted word counts.
    """
    if not encoder:
        # Words that no past text has weigh nothing.
        stages = [HashingTF(inputCol="words", outputCol="counts", numFeatures=FEATURES),
                  IDF(inputCol="counts", outputCol="weighted", minDocFreq=1), Normalizer(inputCol="weighted", outputCol="features")]
        Pipeline(stages=stages).fit(history.select(words(F.col("text")).alias("words"))).save(f"{model_dir}/encoder")
    data = _features(history, model_dir, encoder)
    types = StringIndexer(inputCol="label", outputCol="type_index", stringOrderType="alphabetAsc").fit(data)
    model = LogisticRegression(labelCol="type_index", family="multinomial", regParam=penalty,
                               standardization=False).fit(types.transform(data))
    names = IndexToString(inputCol="prediction", outputCol="type", labels=types.labels)
    PipelineModel([model, names]).save(f"{model_dir}/classifier")


def classify_texts(texts: DataFrame, model_dir: str, encoder: Callable | None = None) -> DataFrame:
    """(id, label, confidence) for ``texts`` (id, text) by the encoder and classifier stored in ``model_dir``.

    Pass the same ``encoder`` as to ``learn_types``.
    """
    typed = PipelineModel.load(f"{model_dir}/classifier").transform(_features(texts.select("id", "text"), model_dir, encoder))
    return typed.select("id", F.col("type").alias("label"), F.array_max(vector_to_array("probability")).alias("confidence"))


def classify_new_texts(spark: SparkSession, base_dir: str, cutoff=DEFAULT_CUTOFF, encoder: Callable | None = None,
                       model_dir: str | None = None) -> DataFrame:
    """Types of the signals received since ``cutoff``, from their texts alone, learned from the earlier ones.

    Covers signals with a text and a label other than none, so that the result
    can be held against the labels.  Without earlier signals there is nothing
    to learn and no row.
    """
    rows = S.distinct_signals(S.read_signals(spark, base_dir)).filter((F.col("label") != "none") & has_text("text"))
    past = F.coalesce(F.col("received_at") < F.lit(cutoff).cast("timestamp"), F.lit(False))
    history = rows.filter(past).select("id", "text", "label")
    if history.isEmpty():
        return spark.createDataFrame([], "id long, label string, confidence double")
    model_dir = model_dir or new_work_dir(spark, "types")
    learn_types(history, model_dir, encoder)
    return classify_texts(rows.filter(~past), model_dir, encoder)
