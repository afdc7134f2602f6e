"""Subword encoding of note texts with a supplied tokenizer, for transformer models.

Notes repeat their words, and tokenizers that drop white space never join two
words.  So texts are split into words by Spark, each distinct word is encoded
once, and the ids are joined back by word and put in order for each note.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortspark.operators.bounded import broadcast_if_bounded
from cohortspark.operators.tokens import fit_length

MAX_LENGTH = 1024
BROADCAST_MAX_WORDS = 1_000_000


def word_ids(words: DataFrame, tokenizer: str) -> DataFrame:
    """(word, ids) for each distinct ``word``, without special tokens; ``tokenizer`` is the content of its JSON file."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Tokenizer.from_str(tokenizer)
        encoder.encode_special_tokens = True
        for batch in batches:
            found = encoder.encode_batch(batch["word"].tolist(), add_special_tokens=False)
            yield batch.assign(ids=[e.ids for e in found])

    return words.select("word").distinct().mapInPandas(encode, "word string, ids array<int>")


def encode_subwords(texts: DataFrame, tokenizer: str, text_col: str = "all_notes",
                    max_length: int = MAX_LENGTH, key: str = "hadm_id") -> DataFrame:
    """(key, input_ids, attention_mask, n_tokens) for every row whose text is not NULL; ``key`` is unique.

    ``tokenizer`` is the path of a JSON file.  Its start and end tokens frame
    each text, which is cut to ``max_length`` ids with them and padded with 0;
    the mask is 1 for real tokens, and ``n_tokens`` counts these.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()
    frame = Tokenizer.from_str(content).encode("").ids
    start, end = (F.array(*map(F.lit, part)).cast("array<int>") for part in (frame[:1], frame[1:]))
    words = texts.where(F.col(text_col).isNotNull()).select(key, F.posexplode(F.split(text_col, r"\s+")).alias("pos", "word"))
    known = broadcast_if_bounded(word_ids(words, content).checkpoint(), BROADCAST_MAX_WORDS)
    ordered = words.join(known, "word").groupBy(key).agg(F.array_sort(F.collect_list(F.struct("pos", "ids"))).alias("parts"))
    kept = F.slice(F.flatten(F.transform("parts", lambda p: p["ids"])), 1, max_length - len(frame))
    framed = ordered.select(key, F.concat(start, kept, end).alias("ids")).withColumn("n_tokens", F.size("ids"))
    mask = F.concat(F.array_repeat(F.lit(1), F.col("n_tokens")), F.array_repeat(F.lit(0), F.lit(max_length) - F.col("n_tokens")))
    return framed.select(key, fit_length(F.col("ids"), F.col("n_tokens"), max_length).alias("input_ids"), mask.alias("attention_mask"), "n_tokens")
