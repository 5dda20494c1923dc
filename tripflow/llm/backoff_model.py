"""Log-probabilities of texts under smoothed word n-grams, run as a weighted backoff automaton.

A text is read once, word by word.  A state is the one or more words read last, if they stand
together anywhere in training.  It has a weighted arc for every word that followed them there,
and a failure arc to the state without the first of its words, which takes over for all other
words.  Below the shortest states, a word is weighted by its smoothed frequency.

All n-grams of the corpus count.  They are never gathered in one place: texts are packed into
blocks, every block asks once for each n-gram it has, and counts come back in the order asked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm.tokens import mixed, text_slices, word_hashes
from tripflow.session import work_dir

#: Words of the longest n-gram.  Every further word takes about as much disk again as the texts, twice over.
LONGEST_NGRAM = 2
#: Weight of the shorter n-grams, in occurrences of a state.
PRIOR = 2.0
#: Characters of the texts that are scored together; a longer document is a block of its own.
BLOCK_CHARS = 4_000_000
#: Characters of the texts whose n-grams are counted together.
SHARD_CHARS = 8_000_000
#: Words that one of the readers working side by side reads.
STRIDE = 256
#: Stand for the end and the start of a text among the hashes of words.
_END, _BEGIN = np.uint64(1), np.uint64(2)

ASKED = "shard long, block long, length int, keys binary, counts binary"
ANSWERED = "shard long, block long, length int, counts binary, total long, kinds long"


class Ngrams:
    """The words of a block's texts, each text between a start and an end, and their n-grams.

    `keys[n]` are the distinct hashes of its n-grams of n + 1 words, ascending, and `of[n]`
    says which of them each word closes; -1 where the text has not enough words before.
    """

    def __init__(self, texts: list[pa.Array]):
        words, docs, first = [], [], 0
        for column in texts:
            for part in text_slices(column):
                found, n = word_hashes(part), len(part.bounds) - 1
                starts = np.searchsorted(found.docs, np.arange(n))
                ends = np.append(starts[1:], len(found.docs))
                words.append(np.insert(found.hashes, np.append(starts, ends), np.repeat([_BEGIN, _END], n)))
                owners = np.insert(found.docs, np.append(starts, ends), np.tile(np.arange(n), 2))
                # A start is put before the end of the text before it, if both fall on one place.
                order = np.argsort(owners, kind="stable")
                words[-1], owners = words[-1][order], owners[order]
                docs.append(owners + first)
                first += n
        self.words = np.concatenate(words) if words else np.empty(0, np.uint64)
        self.docs = np.concatenate(docs) if docs else np.empty(0, np.int64)
        self.texts = first
        place = np.arange(len(self.docs)) - np.searchsorted(self.docs, self.docs)
        self.keys, self.of, grams = [], [], self.words
        for n in range(LONGEST_NGRAM):
            if n:
                grams = mixed(np.roll(grams, 1) * np.uint64(0x9E3779B97F4A7C15) + self.words)
            whole = place >= n
            keys, found = np.unique(grams[whole], return_inverse=True)
            of = np.full(len(grams), -1, dtype=np.int64)
            of[whole] = found
            self.keys.append(keys)
            self.of.append(of)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows as lists of about BLOCK_CHARS of text."""
    for batch in batches:
        sizes, first = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()), 0
        while first < batch.num_rows:
            before = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, before + BLOCK_CHARS, "right")))
            part = batch.slice(first, last - first)
            lists = [pa.ListArray.from_arrays([0, part.num_rows], column) for column in part.columns]
            yield pa.RecordBatch.from_arrays(lists, names=["others", "texts", "training"])
            first = last


def _asked(batches: Iterator[pa.RecordBatch], shard_bits: int) -> Iterator[pa.RecordBatch]:
    """Each block's distinct n-grams by ranges of their hash, with their number in its training texts."""
    for batch in batches:
        for i in range(batch.num_rows):
            ngrams = Ngrams([batch.column(1)[i].values])
            training = batch.column(2)[i].values.to_numpy(zero_copy_only=False)[ngrams.docs]
            rows = []
            for n, (keys, of) in enumerate(zip(ngrams.keys, ngrams.of)):
                counts = np.bincount(of[training & (of >= 0)], minlength=len(keys)).astype(np.uint32)
                shards = (keys >> np.uint64(64 - shard_bits)).astype(np.int64) if shard_bits else np.zeros(len(keys), np.int64)
                for shard in np.unique(shards):
                    a, b = np.searchsorted(shards, [shard, shard + 1])
                    rows.append((shard, batch.column(0)[i].as_py(), n, keys[a:b].tobytes(), counts[a:b].tobytes()))
            types = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays(columns, names=["shard", "block", "length", "keys", "counts"])


def _answered(asked: pa.Table) -> pa.Table:
    """Corpus counts for all that was asked of one shard, in the order of the questions.

    `total` and `kinds` add up the shard's n-grams in the first row of each length.
    """
    rows = {name: asked[name].to_pylist() for name in ("shard", "block", "length", "keys", "counts")}
    out = []
    for length in sorted(set(rows["length"])):
        own = [i for i, n in enumerate(rows["length"]) if n == length]
        keys = [np.frombuffer(rows["keys"][i], np.uint64) for i in own]
        _, found = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.bincount(found, weights=np.concatenate([np.frombuffer(rows["counts"][i], np.uint32) for i in own]))
        stats = int(counts.sum()), int(np.count_nonzero(counts))
        answers = np.split(counts.astype(np.int64)[found], np.cumsum([len(k) for k in keys])[:-1])
        for i, answer in zip(own, answers):
            kind = np.int32 if stats[0] < 2**31 else np.int64
            out.append((rows["shard"][i], rows["block"][i], length, answer.astype(kind).tobytes(), *stats))
            stats = 0, 0
    types = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int64())
    return pa.table([pa.array(c, t) for c, t in zip(zip(*out), types)],
                    names=["shard", "block", "length", "counts", "total", "kinds"])


class BackoffAutomaton:
    """States, arcs and failure arcs for the n-grams that the texts of one block may meet.

    State 0 has read nothing that matters; the others are the n-grams seen in training that are
    shorter than LONGEST_NGRAM.
    """

    def __init__(self, ngrams: Ngrams, counts: list[np.ndarray], level: float):
        self.words, self.vocabulary = ngrams.of[0], max(1, len(ngrams.keys[0]))
        self.plain = np.log10(counts[0] + 0.5) - level
        sizes = [np.count_nonzero(c) for c in counts[:-1]]
        # By length: the state that each n-gram is, 0 if it never occurs in training.
        state_of, first = [], 1
        for c, size in zip(counts, sizes):
            state_of.append(np.where(c > 0, np.cumsum(c > 0) - 1 + first, 0))
            first += size
        self.failure, self.penalty = np.zeros(first, np.int64), np.zeros(first)
        self.shorter_word = np.zeros(self.vocabulary, np.int64)
        self.shorter_word[:len(state_of[0])] = state_of[0]
        arcs, targets, weights, chance = [], [], [], 10**self.plain
        for n in range(1, len(counts)):
            # One place in the texts for each n-gram tells its last word and the n-grams within it.
            at = np.zeros(len(counts[n]), np.int64)
            whole = np.flatnonzero(ngrams.of[n] >= 0)
            at[ngrams.of[n][whole]] = whole
            left, shorter, word = ngrams.of[n - 1][at - 1], ngrams.of[n - 1][at], self.words[at]
            state, total = state_of[n - 1][left], counts[n - 1][left]
            chance = (counts[n] + PRIOR * chance[shorter]) / (total + PRIOR)
            self.penalty[state] = np.log10(PRIOR / (total + PRIOR))
            if n > 1:
                self.failure[state] = state_of[n - 2][ngrams.of[n - 2][at - 1]]
            seen = counts[n] > 0
            longest = state_of[n] if n < len(counts) - 1 else state_of[n - 1][shorter]
            arcs.append((state * self.vocabulary + word)[seen])
            targets.append(longest[seen])
            weights.append(np.log10(chance[seen]))
        self.penalty[0] = 0
        self.arcs, self.targets, self.weights = (np.concatenate(x) for x in (arcs, targets, weights))
        order = np.argsort(self.arcs)
        self.arcs, self.targets, self.weights = self.arcs[order], self.targets[order], self.weights[order]

    def read(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next states, and the log10 probabilities of the words read."""
        state, weight, after = state.copy(), np.zeros(len(word)), self.shorter_word[word]
        going = np.arange(len(word))
        while len(going):
            wanted = state[going] * self.vocabulary + word[going]
            place = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            found = self.arcs[place] == wanted if len(self.arcs) else np.zeros(len(going), bool)
            weight[going[found]] += self.weights[place[found]]
            after[going[found]] = self.targets[place[found]]
            going = going[~found]
            weight[going] += self.penalty[state[going]]
            at_end = going[state[going] == 0]
            weight[at_end] += self.plain[word[at_end]]
            going = going[state[going] > 0]
            state[going] = self.failure[state[going]]
        return after, weight

    def traverse(self, starts: np.ndarray) -> np.ndarray:
        """log10 probability of every word but the starts of texts, 0 for those.

        Long texts are read by several readers side by side.  A state depends on the last words
        alone, so each reader begins a few words early and comes into its first state by reading.
        """
        n = len(self.words)
        out, lead = np.zeros(n), LONGEST_NGRAM - 1
        lengths = np.diff(starts, append=n)
        readers = -(-lengths // STRIDE)
        begin = np.repeat(starts, readers)
        number = np.arange(len(begin)) - np.repeat(np.cumsum(readers) - readers, readers)
        first = begin + number * STRIDE
        last = np.minimum(first + STRIDE, begin + np.repeat(lengths, readers))
        place = np.maximum(first - lead, begin)
        order = np.argsort(place - last, kind="stable")
        first, last, place, begin = first[order], last[order], place[order], begin[order]
        state = np.zeros(len(place), np.int64)
        while len(place := place[:(going := int(np.count_nonzero(place < last[:len(place)])))]):
            state, weight = self.read(state[:going], self.words[place])
            counted = (place >= first[:going]) & (place > begin[:going])
            out[place[counted]] = weight[counted]
            place = place + 1
        return out


def _scored(batches: Iterator[pa.RecordBatch], level: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            ngrams = Ngrams([batch.column(1)[i].values])
            answers = sorted(batch.column(2)[i].as_py(), key=lambda a: (a["length"], a["shard"]))
            counts = []
            for n, keys in enumerate(ngrams.keys):
                parts = [a["counts"] for a in answers if a["length"] == n]
                wide = len(keys) and sum(map(len, parts)) == 8 * len(keys)
                counts.append(np.frombuffer(b"".join(parts), np.int64 if wide else np.int32).astype(np.int64))
            automaton = BackoffAutomaton(ngrams, counts, level)
            starts = np.searchsorted(ngrams.docs, np.arange(ngrams.texts))
            tokens = np.ones(len(ngrams.docs), bool)
            tokens[starts] = False
            of, known = ngrams.docs[tokens], counts[0][ngrams.of[0][tokens]] > 0
            add = lambda weights: pa.array(np.bincount(of, weights=weights, minlength=ngrams.texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[i].values, add(None), add(known).cast(pa.int64()), add(automaton.plain[ngrams.of[0][tokens]]),
                 add(automaton.traverse(starts)[tokens])], names=["others", "n_tokens", "n_known", "base_score", "score"])


def score_texts(docs: DataFrame, training_column: str, text_column: str = "text") -> DataFrame:
    """`docs` without its text, scored by a model of the rows marked in the boolean `training_column`.

    Adds `score`, the log10 probability of the text's words and its end, with A-Z lower-cased.
    For comparison it adds `n_tokens` (words and one end mark), `n_known` (those seen in training),
    `train_tokens` (all training tokens) and `base_score`, the sum of
    log10((c + 0.5) / (N + 0.5 * (V + 1))) with a token's count c, N training tokens and V
    distinct ones.  Columns that have one of the added names are replaced.

    Null texts are empty and null marks false; repeated rows count each time.  Without training
    rows nothing tells words apart and all scores are 0; an empty table stays empty.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "ngram_counts")
    added = ("n_tokens", "n_known", "base_score", "score", "train_tokens")
    kept = [c for c in docs.columns if c != text_column and (c not in added or c == training_column)]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("others"), F.col(text_column).alias("text"),
                       F.coalesce(F.col(training_column), F.lit(False)).alias("training"))
    others = rows.schema["others"].dataType
    packed = T.StructType([T.StructField("others", T.ArrayType(others)), T.StructField("texts", T.ArrayType(T.StringType())),
                           T.StructField("training", T.ArrayType(T.BooleanType()))])
    # Written once, so that a block has the same number whenever it is read again.
    rows.mapInArrow(_packed, packed).withColumn("block", F.monotonically_increasing_id()).write.option(
        "compression", "zstd").parquet(f"{folder}/blocks")
    blocks = spark.read.schema(packed.add("block", T.LongType())).parquet(f"{folder}/blocks")
    chars = blocks.agg(F.sum(F.aggregate("texts", F.lit(0).cast("long"), lambda s, t: s + F.coalesce(F.length(t), F.lit(0))))).first()[0]
    bits = max(4, int((chars or 0) // SHARD_CHARS).bit_length())
    asked = blocks.select("block", "texts", "training").mapInArrow(partial(_asked, shard_bits=bits), ASKED)
    asked.repartition(1 << bits, "shard").groupBy("shard").applyInArrow(_answered, ANSWERED).write.parquet(f"{folder}/counts")
    counts = spark.read.schema(ANSWERED).parquet(f"{folder}/counts")
    totals = counts.filter("length = 0").agg(F.sum("total"), F.sum("kinds")).first()
    # The starts of texts are counted as words before others, but are no tokens.
    begun = blocks.agg(F.sum(F.size(F.filter("training", lambda t: t)))).first()[0] or 0
    tokens, vocabulary = (totals[0] or 0) - begun, (totals[1] or 0) - (begun > 0)
    answers = counts.groupBy("block").agg(F.collect_list(F.struct("length", "shard", "counts")).alias("answers"))
    result = T.StructType([T.StructField("others", others), T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
                           T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())])
    level = float(np.log10(tokens + 0.5 * (vocabulary + 1)))
    scored = blocks.join(answers, "block").select("others", "texts", "answers").mapInArrow(partial(_scored, level=level), result)
    return scored.select("others.*", "n_tokens", "n_known", "base_score", "score", F.lit(tokens).cast("long").alias("train_tokens"))
