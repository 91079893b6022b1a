"""Two principal components of a vector column.

Spark ML's PCA fits on a distributed covariance (a tree aggregate of a
dim x dim Gramian); it does not centre in ``transform``, so the vectors are
centred first by a mean-only StandardScaler.  Each component is signed so
its largest-magnitude loading is positive, making the map reproducible.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_2d(df: DataFrame, vec_col: str = "embedding") -> DataFrame:
    """Add pc1, pc2 to ``df``."""
    from pyspark.ml.feature import PCA, StandardScaler
    from pyspark.ml.functions import array_to_vector, vector_to_array
    v = df.withColumn("_v", array_to_vector(F.transform(vec_col, lambda x: x.cast("double"))))
    scaler = StandardScaler(inputCol="_v", outputCol="_c", withMean=True, withStd=False).fit(v)
    centred = scaler.transform(v)
    pca = PCA(k=2, inputCol="_c", outputCol="_p").fit(centred)
    loadings = pca.pc.toArray()
    signs = np.array([1.0 if loadings[np.argmax(np.abs(loadings[:, j])), j] >= 0 else -1.0 for j in range(2)])
    out = pca.transform(centred).withColumn("_a", vector_to_array("_p"))
    return (out.withColumn("pc1", F.col("_a")[0] * float(signs[0]))
               .withColumn("pc2", F.col("_a")[1] * float(signs[1]))
               .drop("_v", "_c", "_p", "_a"))
