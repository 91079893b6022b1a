"""Text -> fixed-length vector, with a pluggable encoder.

Built in: a pure-JVM encoder (all lower-case word tokens,
hashed term frequencies into ``dim`` buckets, IDF fitted on the corpus,
L2 normalised).  It has no weights to download and
runs inside Spark ML.  Plug-in: any factory returning a function from a
list of texts to a 2-D array; it is built once per Python worker and fed
Arrow batches of ``batch_size`` texts by ``mapInPandas``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigfuse.operators._shipping import ship_by_value

ship_by_value(__name__)


def hashed_tfidf(df: DataFrame, dim: int = 32, text_col: str = "text",
                 id_col: str = "id"):
    """Fit the built-in encoder on ``df``; return (vectors DataFrame, fitted pipeline)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import IDF, HashingTF, Normalizer, RegexTokenizer
    from pyspark.ml.functions import vector_to_array
    base = df.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    tok = RegexTokenizer(inputCol="_text", outputCol="_tok", pattern=r"(?U)\W+", toLowercase=True)
    pipe = Pipeline(stages=[tok]).fit(base)
    toks = pipe.transform(base)
    stages = Pipeline(stages=[HashingTF(inputCol="_tok", outputCol="_tf", numFeatures=dim),
                              IDF(inputCol="_tf", outputCol="_idf"),
                              Normalizer(inputCol="_idf", outputCol="_n", p=2.0)]).fit(toks)
    out = stages.transform(toks).select(
        id_col, F.transform(vector_to_array("_n"), lambda x: x.cast("float")).alias("embedding"))
    return out, (pipe, stages)


def plugin_encoder(df: DataFrame, factory: Callable[[], Callable[[list[str]], np.ndarray]], dim: int,
                   batch_size: int = 32, text_col: str = "text", id_col: str = "id") -> DataFrame:
    """Encode with a user encoder built once per worker; output (id, embedding array<float>)."""

    def run(batches):
        encode = factory()
        for pdf in batches:
            texts = pdf[text_col].fillna("").tolist()
            parts = [np.asarray(encode(texts[i:i + batch_size]), dtype=np.float32)
                     for i in range(0, len(texts), batch_size)]
            mat = np.vstack(parts) if parts else np.zeros((0, dim), dtype=np.float32)
            yield pd.DataFrame({id_col: pdf[id_col].to_numpy(), "embedding": list(mat)})

    return df.select(id_col, text_col).mapInPandas(run, f"{id_col} long, embedding array<float>")
