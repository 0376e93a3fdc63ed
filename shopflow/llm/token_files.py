"""Tokenised corpora as compact binary files in document order.

Documents are sorted by id over many partitions, turned into token ids with an end id after each
document, and written as Parquet. A row holds a run of documents: their ids and lengths, and all
their token ids as Simple-8b words with the word count of every block. ``tokens_before`` counts
the ids of the same file part before the row.
"""

from __future__ import annotations

import os
import sys
import types
import zlib
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm import simple8b
from shopflow.llm.textbytes import LOWER, SpanCodes, Texts, Words, as_texts, blocks, find_words

#: Text that one file part is made from.
PART_BYTES = 32 << 20
#: Words whose ids a worker process remembers.
KNOWN_WORDS = 400_000
#: Words given to the tokenizer at once, whose results take much memory.
BATCH_WORDS = 5_000

FILE_SCHEMA = "part int, tokens_before bigint, doc_ids array<bigint>, lengths array<bigint>, words binary, block_words binary"


def _process_memory(name: str) -> dict:
    """A dictionary that outlives the task, since a worker process runs many tasks."""
    return sys.modules.setdefault(name, types.ModuleType(name)).__dict__


_CODES = np.arange(256)
_LETTER = ((_CODES >= 65) & (_CODES <= 90)) | ((_CODES >= 97) & (_CODES <= 122))
_MARK = np.isin(_CODES, list(b".,;:!?"))


class ByteLetters(dict):
    """How byte-level vocabularies spell a character."""

    def __missing__(self, point: int) -> str:
        from tokenizers.pre_tokenizers import ByteLevel

        self[point] = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(point))[0][0]
        return self[point]


class WordTokenizer:
    """Token ids of many texts, running the tokenizer once for each distinct word.

    Fit for byte-level tokenizers that ignore case, drop white space, keep a run of letters whole
    and never put letters and punctuation into one token, so that a text's ids are those of its
    words and marks in a row.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        kept = _process_memory("_corpus_word_ids")
        if kept.get("definition") != definition:
            kept.update(definition=definition, tokenizer=Tokenizer.from_str(definition), ids={})
        self._tokenizer, self._ids, self._letters = kept["tokenizer"], kept["ids"], ByteLetters()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of ids of each text."""
        words = find_words(texts)
        if not len(words.start):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        data = texts.data.tobytes()
        if b"<|" not in data:  # the names of special tokens are case-sensitive
            texts = Texts(LOWER[texts.data], texts.borders)
        letter, mark = _LETTER[texts.data], _MARK[texts.data]
        parts = np.flatnonzero((letter[1:] & mark[:-1]) | (mark[1:] & letter[:-1])) + 1
        parts = parts[~np.isin(parts, texts.borders)]
        start = np.sort(np.concatenate([words.start, parts]))
        words = Words(start, np.sort(np.concatenate([words.end, parts])), texts.owner(start))
        codes = SpanCodes(texts.data).of(words.start, words.end)
        distinct, first, which = np.unique(codes, return_index=True, return_inverse=True)
        distinct = distinct.tolist()
        if len(self._ids) > KNOWN_WORDS:
            self._ids.clear()
        new = [k for k, code in enumerate(distinct) if code not in self._ids]
        self._learn([distinct[k] for k in new], words.start[first[new]].tolist(), words.end[first[new]].tolist(), texts.data.tobytes())
        ids = [self._ids[code] for code in distinct]
        sizes = np.array([len(found) // 4 for found in ids])
        flat, starts = np.frombuffer(b"".join(ids), dtype=np.uint32), np.cumsum(sizes) - sizes
        each = sizes[which]
        before = np.cumsum(each) - each
        places = np.arange(int(each.sum())) + np.repeat(starts[which] - before, each)
        return flat[places], np.bincount(words.text, weights=each, minlength=len(texts)).astype(np.int64)

    def _learn(self, codes: list[int], start: list[int], end: list[int], data: bytes) -> None:
        """Keeps the ids of words under their codes."""
        tokenize, other = self._tokenizer.model.tokenize, []
        for code, a, b in zip(codes, start, end, strict=True):
            word = data[a:b].decode("utf-8", "replace")
            # A word of small letters is one piece, which the model takes without further steps.
            if word.isalpha() and word == word.lower() and is_normalized("NFC", word):
                word = word if word.isascii() else word.translate(self._letters)
                self._ids[code] = array("I", [token.id for token in tokenize(word)]).tobytes()
            else:
                other.append((code, word))
        for at in range(0, len(other), BATCH_WORDS):
            some = other[at : at + BATCH_WORDS]
            encoded = self._tokenizer.encode_batch_fast([word for _, word in some], add_special_tokens=False)
            self._ids.update((code, array("I", found.ids).tobytes()) for (code, _), found in zip(some, encoded, strict=True))


def _with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> np.ndarray:
    return np.insert(ids, np.cumsum(lengths), end_id)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, part_bytes: int = PART_BYTES) -> None:
    """Writes the token ids of all documents to ``path``, in ascending order of ``doc_id``.

    NULL and empty texts have the end id alone. NULL ids come first; documents with equal ids
    are ordered by text.
    """
    from tokenizers import Tokenizer

    definition = Tokenizer.from_file(tokenizer_file).to_str()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, before, part = WordTokenizer(definition), 0, TaskContext.get().partitionId()
        for batch in batches:
            ids_of, at = batch.column("doc_id").to_pylist(), 0
            for texts in blocks(as_texts(batch.column("text"))):
                ids, lengths = tokenizer.encode(texts)
                ids = _with_end(ids, lengths, end_id)
                words, sizes = simple8b.encode(ids)
                row = [[part], [before], [ids_of[at : at + len(texts)]], [lengths + 1], [words.tobytes()], [sizes.tobytes()]]
                kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(row, kinds, strict=True)], ["part", "tokens_before", "doc_ids", "lengths", "words", "block_words"])
                before, at = before + len(ids), at + len(texts)

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // part_bytes))
    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, FILE_SCHEMA).write.parquet(path)


def read_tokens(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids before it in the corpus), ``n_tokens`` and ``ids_crc32`` of every document in the files."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], dtype=np.int64)
                ends = np.cumsum(lengths)
                words, sizes = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["block_words"], np.int32)
                ids = memoryview(simple8b.decode(words, sizes, int(ends[-1])).astype("<u4").tobytes())
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()), pa.array(row["tokens_before"] + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    ["part", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    # One row per file part, so that the window without a partition is small.
    totals = files.select("part", F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    decoded = files.mapInArrow(decode, "part int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    return decoded.join(totals, "part").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
