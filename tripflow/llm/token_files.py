"""Token ids in ORC files: run-length encoded, indexed and filtered by document id.

Texts are put in order before they are encoded, by id unless told otherwise.  In id order each
file covers a range of ids; row indexes and Bloom filters let a reader skip stripes, and readers
share out the stripes.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripflow.llm.tokens import WHITE_SPACE, release_memory

#: Byte-level vocabularies split texts before white space, and between a letter and one of
#: these marks, so a text can be cut there and each distinct piece encoded once.
_MARKS = np.isin(np.arange(256), list(b".,;:!?)(*%#&/-_=@\""))
_LETTERS = np.isin(np.arange(256) | 32, np.arange(97, 123)) & (np.arange(256) < 128)
#: Text encoded at once; a longer document is taken alone, whole.
SLICE_BYTES = 1 << 22
#: Token ids of known pieces that a worker remembers, give or take one slice's.
REMEMBERED_IDS = 3_000_000
#: Stands between pieces that are encoded in one call.
SEPARATOR = "<|end of piece|>"

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.fpp": "0.01",
}


def _pieces(data: np.ndarray, bounds: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Where pieces start and end; documents marked `whole` are not cut."""
    cut = np.zeros(len(data) + 1, dtype=bool)
    if len(data) > 3:
        space = WHITE_SPACE[data]
        cut[1:-1] = (space[1:] & ~space[:-1]) | (_LETTERS[data[:-1]] & _MARKS[data[1:]])
        # The characters that start with these bytes include other white space, which goes with what follows.
        cut[2:-1] &= data[:-2] != 0xC2
        cut[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
        for doc in np.flatnonzero(whole):
            cut[bounds[doc]:bounds[doc + 1]] = False
    cut[bounds] = True
    return np.flatnonzero(cut)


class Encoder:
    """Token ids of texts; remembers the pieces it has seen."""

    def __init__(self, tokenizer_json: str):
        # Spark runs a worker per core; threads of their own would only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer_json, self.joined = tokenizer_json, Tokenizer.from_str(tokenizer_json)
        self.joined.add_special_tokens([SEPARATOR])
        self.between = self.joined.token_to_id(SEPARATOR)
        # A text that spells out a special token is encoded in one go.
        self.specials = [x.content for x in self.joined.get_added_tokens_decoder().values()]
        self._forget()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """Knows nothing of the separator; only texts that spell it out need this one."""
        return Tokenizer.from_str(self.tokenizer_json)

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.bounds = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        odd = [p for p in pieces if SEPARATOR in p]
        plain = [p for p in pieces if SEPARATOR not in p] if odd else pieces
        groups = [SEPARATOR.join(["", *plain[i:i + 200]]) for i in range(0, len(plain), 200)]
        found = [np.array(x.ids, np.int32) for x in self.joined.encode_batch_fast(groups, add_special_tokens=False)]
        for piece in odd:
            found += [np.array([self.between, *self.tokenizer.encode(piece, add_special_tokens=False).ids], np.int32)]
        ids = np.concatenate(found)
        starts = np.flatnonzero(ids == self.between)
        ends = np.append(starts[1:], len(ids)) - np.arange(1, len(starts) + 1)
        self.known.update(zip(plain + odd if odd else plain, range(len(self.known), len(self.known) + len(starts))))
        self.bounds = np.concatenate([self.bounds, ends + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids[ids != self.between]])

    def __call__(self, texts: pa.LargeStringArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by `end_id`, and where each text's start and end."""
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        whole = np.zeros(len(texts), dtype=bool)
        for special in self.specials:
            whole |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        cuts = _pieces(data, bounds, whole)
        pieces = pa.Array.from_buffers(
            pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self.ids) > REMEMBERED_IDS:
            self._forget()
        new = [p for p in distinct if p not in self.known]
        if new:
            self._learn(new)
        places = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[pieces.indices.to_numpy()]

        sizes = self.bounds[places + 1] - self.bounds[places]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.bounds[places] - ends[:-1], sizes) + np.arange(ends[-1])]
        ends = ends[np.searchsorted(cuts, bounds)]
        return np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[pa.RecordBatch]:
    release_memory()
    encode = _encoder(tokenizer_json)
    for batch in batches:
        texts = pc.fill_null(batch.column(1).cast(pa.large_string()), "")
        sizes, first = np.cumsum(pc.binary_length(texts).to_numpy()), 0
        while first < len(texts):
            before = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")))
            ids, bounds = encode(texts.slice(first, last - first), end_id)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
            for i in range(first, last, 500):
                n = min(500, last - i)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, n), lists.slice(i - first, n)], names=["id", "token_ids"])
            del ids, bounds, lists
            release_memory()
            first = last


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text", order: Sequence[Column] = ()) -> None:
    """Encodes every text and writes ORC files to the new folder `path`, in ascending `order`.

    Rows hold `id_column` and `token_ids`, which end with `end_id`.  A null text is an empty
    one, so it holds the end id alone; a null id comes first.  Repeated ids are all written.
    Without an `order`, texts are ordered by id and those that share an id by text.  An empty table gives a readable file without rows.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    keys = [f"key_{i}" for i in range(len(order))]
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                        *(column.alias(key) for key, column in zip(keys, order)))
    ordered = texts.repartitionByRange(*(keys or ["id"])).sortWithinPartitions(*(keys or ["id", "text"]))
    encoded = ordered.select("id", "text").mapInArrow(partial(_encoded, tokenizer_json=tokenizer_json, end_id=end_id),
                                 f"id {kind}, token_ids array<int>")
    (encoded.withColumnRenamed("id", id_column).write.options(**ORC_OPTIONS)
     .option("orc.bloom.filter.columns", id_column).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a folder of token files; filters on the id skip files, stripes and row groups."""
    return spark.read.orc(path)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length and checksum of each row's ids, and its place among the rows that the task reads."""
    read = 0
    for batch in batches:
        lists = batch.column(1)
        bounds = lists.offsets.to_numpy()
        values = np.ascontiguousarray(lists.values.to_numpy(), dtype="<u4")
        sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums, pa.int64()), batch.column(2),
             batch.column(3), pa.array(np.arange(read, read + len(sums)))],
            names=["id", "n_tokens", "ids_crc32", "file", "block", "row"])
        read += len(sums)


def token_file_index(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """Where each document's ids stand in the whole sequence of files, read from the files.

    Returns `id_column`, `start` (ids of all documents before it), `n_tokens` and
    `ids_crc32`.  Only these few numbers are shuffled, never the ids.
    """
    number = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    stored = read_token_files(spark, path).select(
        id_column, "token_ids", number.alias("file"), F.col("_metadata.file_block_start").alias("block"))
    kind = stored.schema[id_column].dataType.simpleString()
    rows = stored.mapInArrow(_digests, f"id {kind}, n_tokens long, ids_crc32 long, file int, block long, row long").checkpoint()
    earlier = Window.partitionBy(F.lit(1)).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("tokens")).select(
        "file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    # A block of a file is read by one task, from its first row to its last.
    inside = Window.partitionBy("file").orderBy("block", "row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(files, "file")
        .select(F.col("id").alias(id_column), (F.col("before") + F.col("inside")).alias("start"),
                "n_tokens", "ids_crc32")
    )
