"""Requests to, and answers from, hosted text models.

Prompts are JSON built with ``to_json`` from column structs, one per company
or document, so they are valid JSON whatever the text holds. Answers are
read with ``get_json_object``, which gives null for a malformed response.

``apply_model`` is the single place where Python meets rows: a caller's
function receives pandas batches of at most ``batch_size`` texts inside
``mapInPandas``, one partition at a time, with a pause between calls to
respect the service's rate. Each answer, or the error of its batch, is
kept under the row's own id.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from redress.functions.text import is_blank, prefix_chars
from redress.operators.narratives import company_context

COMPANY_MAX_TOKENS = 400
DOCUMENT_PREFIX_CHARS = 3000


def _message_request(text: Column, max_tokens: int | None) -> Column:
    message = F.struct(
        F.lit("user").alias("role"),
        F.array(F.struct(text.alias("text"))).alias("content"),
    )
    fields = [F.array(message).alias("messages")]
    if max_tokens is not None:
        fields.append(F.struct(F.lit(max_tokens).alias("maxTokens")).alias("inferenceConfig"))
    return F.to_json(F.struct(*fields))


def company_prompts(complaints: DataFrame, limit: int = 15) -> DataFrame:
    """One generator request per company with chosen narratives (3 to 4 sentences, 400 tokens)."""
    context = company_context(complaints, limit)
    instruction = F.concat(
        F.lit('Summarise the most common problems consumers report about "'),
        F.col("company"),
        F.lit('" in 3 to 4 sentences of plain business language, based only on these complaint narratives.'),
    )
    text = F.concat(instruction, F.lit("\n\n"), F.col("context"))
    return context.select("company", "n_narratives", _message_request(text, COMPANY_MAX_TOKENS).alias("request"))


def document_prompts(text: DataFrame, chars: int = DOCUMENT_PREFIX_CHARS) -> DataFrame:
    """One generator request per non-blank document: a 2 to 3 sentence summary of its key issue."""
    readable = text.where(~is_blank("extracted_text"))
    instruction = F.lit(
        "Summarise the key issue of this consumer document in 2 to 3 sentences of plain language."
    )
    body = F.concat(instruction, F.lit("\n\n"), prefix_chars("extracted_text", chars))
    return readable.select("upload_id", _message_request(body, None).alias("request"))


def first_text_item(response: Column) -> Column:
    """The text of the first content item of a generator response; null when absent or malformed."""
    return F.get_json_object(response, "$.output.message.content[0].text")


def read_model_responses(responses: DataFrame, key: str, response_col: str = "response") -> DataFrame:
    """``key`` and ``summary_text`` for each stored response."""
    return responses.select(key, first_text_item(F.col(response_col)).alias("summary_text"))


ModelFn = Callable[[list[str]], list[str]]

ANSWER_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("answer", T.StringType()),
    T.StructField("error", T.StringType()),
])


def apply_model(
    df: DataFrame,
    id_col: str,
    text_col: str,
    fn: ModelFn,
    batch_size: int = 25,
    pause: float = 0.2,
    concurrency: int | None = None,
) -> DataFrame:
    """Send texts to ``fn`` in batches of ``batch_size`` and gather answers by id.

    ``fn`` takes a list of texts and returns one answer per text. When the
    call for a batch raises, its texts are sent again one by one, so that only
    a text that fails by itself gets an ``error`` (the exception type) and no
    answer. ``concurrency`` caps the number of partitions calling the service
    at once.
    """
    rows = df.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    if concurrency is not None:
        rows = rows.repartition(concurrency)

    def ask(texts: list[str]) -> list[tuple[str | None, str | None]]:
        try:
            answers = list(fn(texts))
            if len(answers) != len(texts):
                raise ValueError("model returned a different number of answers")
            return [(answer, None) for answer in answers]
        except Exception as exc:  # reported with the text that causes it, never dropped
            if len(texts) == 1:
                return [(None, type(exc).__name__)]
            return [found for text in texts for found in ask([text])]

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = True
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                part = batch.iloc[start : start + batch_size]
                if not first and pause > 0:
                    time.sleep(pause)
                first = False
                answers = ask(part["text"].tolist())
                yield pd.DataFrame([(i, *a) for i, a in zip(part["id"], answers)], columns=["id", "answer", "error"])

    answers = rows.mapInPandas(call, ANSWER_SCHEMA)
    id_type = df.schema[id_col].dataType
    return answers.select(F.col("id").cast(id_type).alias(id_col), "answer", "error")
