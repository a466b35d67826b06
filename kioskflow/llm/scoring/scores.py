"""Document scoring with language models."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kioskflow.llm.core.batches import (
    unique_column_name,
    sanitise_text,
    with_struct_fields,
)
from kioskflow.llm.core.by_text import DISTINCT_TEXT_COLUMNS, join_text_results
from kioskflow.llm.core.vocabulary import MAX_FREQUENT_KEYS
from kioskflow.llm.scoring.context_model import ContextModel
from kioskflow.llm.scoring.unigrams import UnigramModel
from kioskflow.sources.workspace import ScratchScope, tabulate


def score_texts(
    docs: DataFrame,
    models: Sequence[ContextModel | UnigramModel],
    *,
    text_column: str = "text",
    frequent_keys: int = MAX_FREQUENT_KEYS,
) -> DataFrame:
    """Add each model's `scores` columns, overwriting existing columns with the same names.

    Pass at most one model of each type. Only the text column is read and the models are not
    updated, so texts are scored independently. All rows are preserved, duplicate rows get identical
    scores, and empty input gives empty output. A null or empty text is scored as just the
    end-of-text marker, and long texts are never truncated. Up to `frequent_keys` of a model's words
    or n-grams are broadcast and the rest are joined; this does not affect the results.
    """
    text = sanitise_text(text_column)
    struct_column = unique_column_name(docs, "scores")
    with ScratchScope() as scratch:
        score_dfs = [model.scores(docs, text, frequent_keys) for model in models]
        joined_df = tabulate(
            reduce(
                lambda left, right: left.join(right, DISTINCT_TEXT_COLUMNS), score_dfs
            )
        )
        scratch.keep(joined_df)
    return with_struct_fields(
        join_text_results(docs, text, joined_df, struct_column), F.col(struct_column)
    ).drop(struct_column)
