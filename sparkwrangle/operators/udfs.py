"""Extension points for callers' own Python code, always Arrow-batched.

Built-in expressions come first; these wrap a caller's function when nothing built in
expresses it. Group-level functions need each group to fit in one task's memory.
"""

from __future__ import annotations

import os
from typing import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalar(fn: Callable[[pd.Series], pd.Series], return_type: str) -> Callable[..., Column]:
    """A vectorised one-value-in, one-value-out function over pandas Series batches."""
    return F.pandas_udf(fn, return_type)


def group_aggregate(fn: Callable[[pd.Series], object], return_type: str) -> Callable[..., Column]:
    """A Series-to-scalar aggregate usable in ``groupBy().agg``."""
    return F.pandas_udf(fn, return_type)


def group_apply(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                schema: str) -> DataFrame:
    """Run ``fn`` once per group on a pandas frame of the group."""
    return df.groupBy(*keys).applyInPandas(fn, schema)


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``fn`` on Arrow batches of rows; it may add, drop or multiply rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)
    return df.mapInPandas(run, schema)


def batch_predict(make_predict_fn: Callable, return_type, batch_size: int = 64,
                  input_tensor_shapes=None) -> Callable[..., Column]:
    """Score a caller's model over a whole table in Arrow batches.

    ``make_predict_fn`` builds the model once per Python worker and returns a function
    from input arrays to outputs, as ``pyspark.ml.functions.predict_batch_udf`` expects.
    """
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql import types as T
    if isinstance(return_type, str):  # a simple type name such as "double" or "float"
        return_type = {"double": T.DoubleType(), "float": T.FloatType(), "long": T.LongType(),
                       "int": T.IntegerType(), "string": T.StringType()}[return_type]
    return predict_batch_udf(make_predict_fn, return_type=return_type, batch_size=batch_size,
                             input_tensor_shapes=input_tensor_shapes)


def with_model_scores(df: DataFrame, model_file: str, load: Callable[[str], Callable[[np.ndarray], np.ndarray]],
                      features: str, size: int, to: str = "scores", batch_size: int = 1024) -> DataFrame:
    """Add the class scores that a fitted model gives each row.

    ``model_file`` lies on shared storage under a name of its own. Every machine fetches it
    once, and every worker process loads it once with ``load``, which returns a function from
    a matrix of samples to a matrix of scores. ``features`` are arrays of ``size`` numbers;
    missing elements reach the model as NaN. Rows without features get no scores.
    """
    from pyspark.sql import types as T
    df.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    def model() -> Callable[[np.ndarray], np.ndarray]:
        return load(SparkFiles.get(name))

    score = batch_predict(model, T.ArrayType(T.DoubleType()), batch_size, [[size]])
    whole = F.transform(F.coalesce(features, F.array_repeat(F.lit(None).cast("double"), size)),
                        lambda x: F.coalesce(x.cast("double"), F.lit(float("nan"))))
    return df.withColumn(to, F.when(F.col(features).isNotNull(), score(whole)))
