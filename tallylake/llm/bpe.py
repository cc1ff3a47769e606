"""Corpus encoding and decoding with a word-level BPE tokenizer.

Words repeat throughout a corpus, so each distinct word is tokenized only once. The resulting lookup
table is joined back to each document's words, preserving their positions. Frequent words use a
size-limited broadcast join, which also handles all hot keys, and the long tail uses a shuffle join.
Decoding joins the token ids to the broadcast vocabulary.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType
from tokenizers import Tokenizer

from tallylake.llm.batches import flatten_lists, rebatch_by_group
from tallylake.llm.columns import bind_once, row_key, text_or_empty
from tallylake.llm.storage import stored
from tallylake.sources.workspace import materialize

# Split words on whitespace and before punctuation that follows a letter.
_WORD_BOUNDARY_PATTERN = r"[\x20\x09-\x0D]+|(?=[.,;:!?])(?<=[A-Za-z])"
_PROBE_TEXT = "It's 12.5 o'clock, Zoë!  Well...\tyes;\nno? <|endoftext|> x: y"

# Placeholder for a rare word among the token ids of the frequent words.
_PLACEHOLDER_ID = -1

_HASH_TABLE_BYTES_PER_WORD = 96
_DOCUMENTS_PER_BATCH = 256
_ELEMENTS_PER_ROW = 16


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a file, with truncation and padding disabled.

    Raises `ValueError` unless the tokenizer encodes each word independently and decodes by joining
    its pieces with spaces. Tokenizers that drop whitespace and use end-of-word markers do this.
    """
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_ids, *ids_per_word = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in (_PROBE_TEXT, *re.split(_WORD_BOUNDARY_PATTERN, _PROBE_TEXT))
    )
    if text_ids != [token_id for word_ids in ids_per_word for token_id in word_ids]:
        raise ValueError(f"{path} does not encode each word on its own")
    expected_text = " ".join(map(tokenizer.id_to_token, text_ids))
    if tokenizer.decode(text_ids, skip_special_tokens=False) != expected_text:
        raise ValueError(f"{path} has a decoder that does more than join its pieces")
    return tokenizer


def build_word_table(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Return each distinct `word` in the corpus with its `count` and token `ids`."""
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("array<int>")
    def encode_words(words: pa.Array) -> pa.Array:
        # Spark allocates one core per task, so disable the tokenizer's own thread pool.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = broadcast_tokenizer.value.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    counts = (
        docs.select(F.explode(_split_words(text_column)).alias("word"))
        .groupBy("word")
        .count()
    )
    return counts.withColumn("ids", encode_words("word"))


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_broadcast_bytes: int = 64 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and the token `ids` of its full text, without adding special tokens.

    The most frequent words are broadcast, up to `max_broadcast_bytes`.

    Null or empty text yields no tokens. Each input row produces one output row, even if its id is
    null or duplicated. Other columns are ignored, and empty input gives an empty result.
    """
    word_table = stored(build_word_table(docs, tokenizer, text_column))
    is_frequent = F.col("count") > _find_rare_word_threshold(
        word_table, max_broadcast_bytes
    )
    frequent, rare = (
        word_table.where(condition).drop("count")
        for condition in (is_frequent, ~is_frequent)
    )

    doc_words = docs.select(
        row_key(id_column, text_column).alias("key"),
        _split_words(text_column).alias("words"),
    )
    rare_ids_by_doc = stored(
        _explode_with_position(doc_words, "key", F.col("words"), "word")
        .join(F.broadcast(frequent.select("word")), "word", "left_anti")
        .join(rare.hint("shuffle_hash"), "word")
        # A join task rarely sees two words from one document, so map-side aggregation cannot help.
        .repartition("key")
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"].alias(
                "fillings"
            )
        )
    )

    id_type = np.min_scalar_type(max(tokenizer.get_vocab().values()) - _PLACEHOLDER_ID)
    key_field = doc_words.schema["key"]
    packed_docs = _join_elements(doc_words, frequent, _ids_or_placeholders).mapInArrow(
        partial(_pack_documents, id_type),
        StructType([key_field]).add("packed", "binary"),
    )
    output_schema = StructType([key_field.dataType["id"]]).add(
        "ids", ArrayType(IntegerType())
    )
    return (
        packed_docs.join(rare_ids_by_doc.hint("shuffle_hash"), "key", "left")
        .select("key.id", "packed", F.coalesce("fillings", F.array()).alias("fillings"))
        .mapInArrow(partial(_fill_placeholders, id_type), output_schema)
        .withColumnRenamed("id", id_column)
    )


def build_vocab_table(spark: SparkSession, tokenizer: Tokenizer) -> DataFrame:
    """Return the vocabulary as a DataFrame of token `id` and `piece`."""
    vocab = tokenizer.get_vocab(with_added_tokens=True)
    vocab_table = pa.table(
        {"id": pa.array(vocab.values(), pa.int32()), "piece": list(vocab)}
    )
    return materialize(spark.createDataFrame(vocab_table).coalesce(1))


def decode(
    encoded: DataFrame,
    tokenizer: Tokenizer,
    ids_column: str = "ids",
    text_column: str = "text",
) -> DataFrame:
    """Replace each row's token ids with their space-separated pieces, including special tokens.

    Null and unknown ids are skipped, so a null or empty list yields an empty string. Other columns
    pass through, but an existing `text_column` is overwritten. The vocabulary is broadcast, so no
    shuffle is needed.
    """
    nested_df = encoded.withColumn(text_column, F.lit("")).select(
        F.struct("*").dropFields(ids_column).alias("row"),
        F.col(ids_column).alias("ids"),
    )
    vocab_table = build_vocab_table(encoded.sparkSession, tokenizer)
    return (
        _join_elements(
            nested_df, vocab_table, lambda _, found: F.concat_ws(" ", *found)
        )
        .mapInArrow(
            _join_parts, StructType([nested_df.schema["row"]]).add("text", "string")
        )
        .select(F.col("row").withField(text_column, F.col("text")).alias("row"))
        .select("row.*")
    )


def _split_words(text_column: str) -> Column:
    return F.split(text_or_empty(text_column), _WORD_BOUNDARY_PATTERN)


def _find_rare_word_threshold(word_table: DataFrame, budget_bytes: int) -> int:
    """Return a count threshold such that all words above it fit within the broadcast budget.

    Words that occur only once are always treated as rare.
    """
    entry_bytes = (
        2 * F.octet_length("word") + 4 * F.size("ids") + _HASH_TABLE_BYTES_PER_WORD
    )
    # Eight buckets per doubling of the count limit the histogram to a few hundred rows.
    histogram = word_table.groupBy(F.floor(8 * F.log2("count"))).agg(
        F.max("count"), F.sum(entry_bytes)
    )
    for _, max_count, bucket_bytes in sorted(histogram.collect(), reverse=True):
        budget_bytes -= bucket_bytes
        if budget_bytes < 0:
            return max_count
    return 1


def _explode_with_position(
    df: DataFrame, key_column: str, elements: Column, alias: str
) -> DataFrame:
    """Explode `elements` into one row each, with the element's `position` and `key_column`."""
    # Bind the key here, or Spark would defer its evaluation and recompute it for every element.
    bound_key = bind_once(F.col(key_column), lambda value: value)
    return df.select(bound_key.alias(key_column), elements.alias("elements")).select(
        key_column, F.posexplode_outer("elements").alias("position", alias)
    )


def _join_elements(
    df: DataFrame,
    lookup_df: DataFrame,
    combine: Callable[[Column, list[Column]], Column],
) -> DataFrame:
    """Left-join each array element of `df` (head, array) to a small `lookup_df` (element, value).

    Sending Python one row per word or token would dominate the runtime. Instead, each array is
    exploded into fixed-size chunks, each chunk index is joined to the same broadcast table, and
    `combine` reduces a chunk and its matched values to one `part`. A row's parts stay contiguous
    and ordered, and only the first carries the `head`, so reassembling them needs no shuffle.
    """
    head_column, array_column = df.columns
    indices = range(_ELEMENTS_PER_ROW)
    starts = F.sequence(
        F.lit(0), F.greatest(F.size(array_column) - 1, F.lit(0)), F.lit(len(indices))
    )
    chunks = F.transform(
        starts,
        lambda start: F.array(*(F.get(array_column, start + i) for i in indices)),
    )
    joined = _explode_with_position(df, head_column, chunks, "stretch")
    for index in indices:
        aliased = F.broadcast(lookup_df.toDF(f"element_{index}", f"value_{index}"))
        joined = joined.join(
            aliased, F.col("stretch")[index] == F.col(f"element_{index}"), "left"
        )
    return joined.select(
        F.when(F.col("position") == 0, F.col(head_column)).alias("head"),
        combine(F.col("stretch"), [F.col(f"value_{index}") for index in indices]).alias(
            "part"
        ),
    )


def _ids_or_placeholders(words: Column, found: list[Column]) -> Column:
    """Return the token ids for a chunk of words, with a placeholder for each unmatched word.

    The nulls that pad a document's last chunk produce no ids.
    """
    fallbacks = (
        F.when(words[i].isNull(), F.array()).otherwise(F.lit([_PLACEHOLDER_ID]))
        for i in range(len(found))
    )
    return F.concat(*map(F.coalesce, found, fallbacks))


def _find_head_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(batch["head"].is_valid().to_numpy(zero_copy_only=False))


def _pack_documents(
    id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compress each document's ids and placeholders into one row, a third of their shuffle size."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch, offsets in rebatch_by_group(batches, _find_head_offsets):
        ids, part_offsets = flatten_lists(batch["part"])
        downcast_ids = (ids.to_numpy() - _PLACEHOLDER_ID).astype(id_type)
        packed = [
            compress(doc.tobytes())
            for doc in np.split(downcast_ids, part_offsets[offsets[1:-1]])
        ]
        yield pa.record_batch(
            {"key": batch["head"].take(offsets[:-1]), "packed": packed}
        )


def _fill_placeholders(
    id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decompress each document and replace its placeholders, in order, with rare-word token ids."""
    decompress = zstandard.ZstdDecompressor().decompress
    for input_batch in batches:
        for start in range(0, input_batch.num_rows, _DOCUMENTS_PER_BATCH):
            batch = input_batch.slice(start, _DOCUMENTS_PER_BATCH)
            buffers = [decompress(packed) for packed in batch["packed"].to_pylist()]
            partial_ids = (
                np.frombuffer(b"".join(buffers), id_type).astype(np.int32)
                + _PLACEHOLDER_ID
            )
            rare_ids, rare_offsets = flatten_lists(batch["fillings"].flatten())
            lengths = np.ones(len(partial_ids), np.int32)
            lengths[partial_ids == _PLACEHOLDER_ID] = np.diff(rare_offsets)
            ids = np.repeat(partial_ids, lengths)
            ids[ids == _PLACEHOLDER_ID] = rare_ids.to_numpy()
            partial_offsets = np.cumsum([0, *map(len, buffers)]) // id_type.itemsize
            offsets = np.append(0, np.cumsum(lengths))[partial_offsets]
            yield pa.record_batch(
                {"id": batch["id"], "ids": pa.ListArray.from_arrays(offsets, ids)}
            )


def _join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, _find_head_offsets):
        parts = batch["part"]
        non_empty = np.flatnonzero(pc.binary_length(parts))
        row_parts = pa.ListArray.from_arrays(
            np.searchsorted(non_empty, offsets), parts.take(non_empty)
        )
        texts = pc.binary_join(row_parts, pa.scalar(" ", parts.type))
        yield pa.record_batch({"row": batch["head"].take(offsets[:-1]), "text": texts})
