"""Apply any text model to a column of prompts."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TextModel = Callable[[str], str]


def get_model_name(model: TextModel) -> str:
    """Return the model name used to attribute generated text."""
    return getattr(model, "__name__", type(model).__name__)


def generate_completions(
    df: DataFrame,
    model: TextModel,
    prompt_col: str = "prompt",
    concurrency: int = 1,
    attempts: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``outcome`` (DONE, FAILED or SKIPPED), ``completion`` and ``error_message`` to each row.

    ``model`` is serialized to each task, so it should open connections or load weights lazily on
    the first call. Null prompts are skipped, and a prompt that fails all its ``attempts`` does not
    affect other rows. For a remote model, ``concurrency`` is the number of in-flight calls per task.

    Model calls cost far more than the input size suggests, so rows are first repartitioned evenly
    into ``num_partitions``. This defaults to the larger of the session's shuffle partition count
    and its default parallelism.

    Every evaluation of the result calls the model again, so materialize it before use.
    """

    def complete_with_retries(prompt: str | None) -> tuple[str | None, str | None]:
        error_message = None
        for _ in range(max(1, attempts) if prompt is not None else 0):
            try:
                # Encode here so that a response that is not valid text fails only this row.
                return str.encode(model(prompt)).decode(), None
            except Exception as error:
                error_message = f"{type(error).__name__}: {error}".encode(
                    errors="replace"
                ).decode()
        return None, error_message

    @F.arrow_udf("completion STRING, error_message STRING")
    def completion_udf(prompts: pa.Array) -> pa.Array:
        if concurrency > 1:
            with ThreadPoolExecutor(concurrency) as pool:
                responses = list(pool.map(complete_with_retries, prompts.to_pylist()))
        else:
            responses = [
                complete_with_retries(prompt) for prompt in prompts.to_pylist()
            ]
        return pa.array(
            responses, pa.struct({"completion": pa.utf8(), "error_message": pa.utf8()})
        )

    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = df.repartition(
        num_partitions or max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    )
    return repartitioned_df.withColumn(
        "_reply", completion_udf.asNondeterministic()(prompt_col)
    ).selectExpr(
        "* EXCEPT (_reply)",
        """CASE WHEN _reply.completion IS NOT NULL THEN 'DONE'
                WHEN _reply.error_message IS NOT NULL THEN 'FAILED'
                ELSE 'SKIPPED' END AS outcome""",
        "_reply.*",
    )
