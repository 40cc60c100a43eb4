"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Text is greedily parsed into the longest phrases found in each language's training sample. Each
phrase costs one pointer into the sample plus one byte, which makes costs comparable across sample
sizes. The predicted language is the one with the lowest cost in bits.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    length,
    lit,
    min_by,
    pmod,
    substring,
    xxhash64,
)

from signalbox.llm.documents import doc_id, document_struct, document_text
from signalbox.llm.suffix_automaton import TextBlocks, build_automaton
from signalbox.llm.tasks import make_batched_udf, use_small_batches

UNDETERMINED = "und"

_BYTE_BITS = 8
_NON_LETTER_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_LETTERS_ONLY_TABLE = bytes.maketrans(_NON_LETTER_BYTES, b" " * len(_NON_LETTER_BYTES))

# Maps each language to its sample size in bytes and the sample's suffix automaton.
LanguageModel = Mapping[str, tuple[int, np.ndarray]]


def train_language_model(
    docs: DataFrame,
    passages_per_language: int = 250,
    passage_chars: int = 400,
    max_languages: int = 200,
) -> LanguageModel:
    """Train a model on a sample of the documents for each ``lang`` label.

    The middle ``passage_chars`` characters of each labeled document are a candidate passage if they
    contain a letter. Each language's passages are hashed into ``passages_per_language`` buckets,
    keeping the one with the lowest hash per bucket. Sampling is therefore independent of duplicates
    and row order, and no task collects all of a large language. The three limits bound the size of
    the broadcast model: about 2.5 MB per Latin-script language with the defaults.

    Raises:
        ValueError: If there are more than ``max_languages`` labels.
    """
    text = document_text()
    start = greatest(((length(text) - passage_chars) / 2).cast("int"), lit(0)) + 1
    candidates = docs.select(
        col("lang").cast("string"), substring(text, start, passage_chars)
    )
    candidates = (
        candidates.toDF("lang", "passage")
        .dropna()
        .filter(col("passage").rlike(r"\p{L}"))
    )
    passage_hash = xxhash64("passage")
    buckets = candidates.groupBy(
        "lang", pmod(passage_hash, lit(passages_per_language)).alias("slot")
    )
    sample_df = buckets.agg(min_by("passage", passage_hash).alias("passage"))
    model_df = sample_df.groupBy("lang").applyInArrow(
        _train_language, "lang string, size long, table binary"
    )
    rows = model_df.take(max_languages + 1)
    if len(rows) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    return {lang: (size, np.frombuffer(table, np.int64)) for lang, size, table in rows}


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and the input as ``document`` for each row.

    Predictions depend only on the text. The score (0 to 1) is the fraction of bits the best
    language saves over the second best or over raw bytes, whichever is cheaper; it is near 0 for
    mixed and unknown languages. Ties are broken by label sort order. The result is ``und`` with
    score 0 if the text is null or has no letters, or if the model is empty.
    """
    use_small_batches(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(dict(model))
    predict_udf = make_batched_udf(
        lambda texts: predict_languages(texts, broadcast_model.value),
        "struct<lang_pred string, score double>",
    )
    # Wrap the UDF in a generator expression so a downstream filter does not re-evaluate it.
    return docs.select(
        doc_id(), inline(array(predict_udf(document_text()))), document_struct()
    )


def predict_languages(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    """Compute ``lang_pred`` and ``score`` for each text in a batch."""
    blocks = TextBlocks([normalized(text) for text in texts.to_pylist()])
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if model:
        languages = sorted(model)
        has_letters = blocks.lengths > 0
        costs = [
            blocks.count_phrases(table)[has_letters] * (np.log2(size + 1) + _BYTE_BITS)
            for size, table in map(model.get, languages)
        ]
        best_cost, *other_costs = np.sort(costs, axis=0)
        baseline_cost = np.min(
            [*other_costs, _BYTE_BITS * blocks.lengths[has_letters]], axis=0
        )
        labels[has_letters] = np.array(languages, object)[np.argmin(costs, axis=0)]
        scores[has_letters] = np.maximum(1 - best_cost / baseline_cost, 0)
    columns = [pa.array(labels, pa.string()), pa.array(scores)]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def normalized(text: str) -> bytes:
    """Lowercase text, split it on ASCII non-letters and surround each word with single spaces.

    Returns empty bytes if the text has no letters.
    """
    if not any(map(str.isalpha, text)):
        return b""
    return b" ".join(
        [b"", *text.lower().encode().translate(_LETTERS_ONLY_TABLE).split(), b""]
    )


def _train_language(passages: pa.Table) -> pa.Table:
    # Normalized text never contains a line feed, so matches cannot cross passage boundaries.
    sample = b"\n".join(
        map(normalized, passages.sort_by("slot")["passage"].to_pylist())
    )
    table = build_automaton(sample).tobytes()
    return pa.table(
        {"lang": passages["lang"][:1], "size": [len(sample)], "table": [table]}
    )
