"""Tokens per document, without encoding the documents.

Every distinct word of the corpus is encoded once.  Each document's number of
tokens is then the sum over its words of frequency times tokens per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.runtime import materialize

#: Words are cut at these characters only: every tokenizer whose pre-tokens never
#: hold white space gives a text as many tokens as its words have together.
SEPARATORS = r"[ \t\n\x0B\f\r]+"
#: A word is common from this share of all words; so at most two million are.
COMMON_SHARE = 1 / 2_000_000


def count_tokens(documents: DataFrame, tokenizer: str, common_share: float = COMMON_SHARE) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    ``tokenizer`` is a file of the ``tokenizers`` library whose pre-tokens hold no
    white space.  Common words, whose number ``common_share`` bounds, are looked
    up from a broadcast table where the text is read; only rare words are
    shuffled to the table of all words, so no word gathers many rows.  Null and
    empty texts have 0 bytes and 0 tokens.  Rows that share a ``doc_id``, null
    included, count as one document.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = texts.select("doc_id", F.explode(F.split("text", SEPARATORS)).alias("word")).where("word != ''")
    pieces = _tokens_per_word(words, tokenizer)
    total = pieces.agg(F.sum("frequency")).first()[0] or 0
    is_common = F.col("frequency") >= F.lit(max(1.0, total * common_share))
    common = F.broadcast(pieces.where(is_common).select("word", "n_tokens"))
    rare = pieces.where(~is_common).select("word", F.col("n_tokens").alias("rare_tokens"))

    looked_up = words.join(common, "word", "left")
    in_common = looked_up.where("n_tokens IS NOT NULL").groupBy("doc_id").agg(F.sum("n_tokens").alias("n_tokens"))
    # dealt by word once, for the frequencies and the join
    frequencies = looked_up.where("n_tokens IS NULL").select("word", "doc_id").repartition("word").groupBy("word", "doc_id").agg(F.count("*").alias("frequency"))
    in_rare = frequencies.join(rare, "word").select("doc_id", (F.col("frequency") * F.col("rare_tokens")).alias("n_tokens"))
    sizes = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_tokens"))
    no_bytes = F.lit(0).cast("long").alias("n_bytes")
    counted = in_common.unionByName(in_rare).select("doc_id", no_bytes, "n_tokens")
    return sizes.unionByName(counted).groupBy("doc_id").agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens"))


def _tokens_per_word(words: DataFrame, tokenizer: str) -> DataFrame:
    """``word``, ``frequency`` in the corpus and ``n_tokens``, stored as it is read several times."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(tokenizer)
        for rows in batches:
            found = library.encode_batch_fast(rows.column("word").to_pylist(), add_special_tokens=False)
            n_tokens = pa.array([len(x) for x in found], pa.int64())
            yield pa.record_batch([rows.column("word"), rows.column("frequency"), n_tokens], names=["word", "frequency", "n_tokens"])

    counted = words.groupBy("word").agg(F.count("*").alias("frequency"))
    return materialize(counted.mapInArrow(encode, "word string, frequency long, n_tokens long"), "word-tokens")
