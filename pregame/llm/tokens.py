"""Token ids in compressed binary shards with random access.

Documents are tokenized in ascending id order and cut into shards of about
``shard_tokens`` ids. Every shard is compressed by its own grammar (Re-Pair): the most
frequent neighbouring pairs are replaced by new symbols, again and again, within documents
only. A shard stores the rules and the length that each expands to, so that any span of
ids can be decoded without touching the rest.

A shard is one self-contained binary value; Spark writes them as rows of Parquet files, so
a lost task leaves nothing half written and any file system that Spark knows will do. Its
layout, little-endian:

====================  ==================================================
``TIDS``              four bytes
5 unsigned 64-bit     first rule's symbol, rules, documents, symbols, bytes a symbol
int64 x documents     document ids
int64 x documents     ids in each document
uint32 x 2 x rules    the pair that each rule stands for
uint32 x rules        ids that each rule expands to
symbols               two or four bytes each
====================  ==================================================
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, islice
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregame.llm.common import table
from pregame.session import stored

MAGIC = b"TIDS"
#: Distinct words whose ids a Python worker remembers before it forgets the later half.
WORDS_KEPT = 600_000
#: Words tokenized in one call, and texts split into words together.
CALL, TEXTS = 4096, 1024
#: Tells whether words can be tokenized one by one: cases, accents, marks and white space.
PROBE = "It's a Test,  of\tGR\u00dc\u00dfE. na\u00efve \u00c9tude, 42 \u0421\u043b\u043e\u0432\u043e \u4e2d\u6587 e\u0301t\u00e9... (x)\n"


class WordIds(dict):
    """Ids of words seen so far: word -> row; the rows' ids lie one after another.

    Many tokenizers split at white space before anything else. A text's ids are then its
    words' ids in a row, and each distinct word needs tokenizing only once. Whether that
    holds is tried out on a probe; other tokenizers get every text whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.merged, self.letters = self.tokenizer.model.tokenize, _ByteLetters()
        #: Texts with one of these, in any case, are tokenized whole: the tokenizer looks for them before anything else.
        self.added = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = True
        self.reset()
        self.by_word = next(self.encode(pa.array([PROBE]))).tolist() == self.whole([PROBE])[0]
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.starts, self.ids = np.zeros(1 << 16, np.int64), np.empty(1 << 16, np.int32)
        self.known, self.used = 0, 0

    def forget(self, kept: int) -> None:
        """Keep the words seen first, which are the most frequent ones."""
        first = list(islice(self.items(), kept))
        self.clear()
        self.update(first)
        self.known, self.used = kept, int(self.starts[kept])

    def __missing__(self, word: str) -> int:
        self[word] = row = len(self)
        self.new.append(word)
        return row

    def whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _simple(self, word: str) -> list[int] | None:
        """Ids of a word of plain letters, with or without a full stop or comma, straight from the vocabulary's merges."""
        if not word:  # white space at a text's end leaves one
            return []
        letters, mark = (word[:-1], word[-1]) if word[-1] in ".," else (word, "")
        if not letters.isascii():
            if max(letters) >= "\u0600" or "\u03a3" in letters or not is_normalized("NFC", letters):
                return None
            letters = letters.lower()
        if not letters.isalpha():
            return None
        ids = [t.id for t in self.merged(letters if letters.isascii() else letters.translate(self.letters))]
        return ids + [t.id for t in self.merged(mark)] if mark else ids

    def _learn(self) -> None:
        words = self.new
        merged, simple = self.merged, self._simple
        found = [[t.id for t in merged(w)] if w.isascii() and w.isalpha() else simple(w) for w in words]
        others = [i for i, ids in enumerate(found) if ids is None]
        for at in range(0, len(others), CALL):
            some = others[at : at + CALL]
            for i, ids in zip(some, self.whole([words[i] for i in some]), strict=True):
                found[i] = ids
        ends = np.cumsum([len(x) for x in found]) + self.used
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        while len(self) >= len(self.starts):
            self.starts = np.concatenate([self.starts, np.empty_like(self.starts)])
        self.ids[self.used : ends[-1]] = np.fromiter(chain.from_iterable(found), np.int32, int(ends[-1]) - self.used)
        self.starts[self.known + 1 : len(self) + 1] = ends
        self.known, self.used = len(self), int(ends[-1])
        self.new = []

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text of a string array; null is empty."""
        lowered = pc.ascii_lower(texts.fill_null(""))  # the tokenizer lower-cases the other letters alike
        whole = np.full(len(texts), not self.by_word)
        for token in self.added:
            whole |= pc.match_substring(lowered, token).to_numpy(zero_copy_only=False)
        if whole.all():
            ids, bounds = np.empty(0, np.int32), [0] * (len(texts) + 1)
        else:
            ids, bounds = self._by_words(pc.ascii_split_whitespace(lowered))
        for i, (start, stop) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            yield np.array(self.whole([texts[i].as_py() or ""])[0], np.int32) if whole[i] else ids[start:stop]

    def _by_words(self, texts: pa.ListArray) -> tuple[np.ndarray, list[int]]:
        """Ids of all words in a row, and where each text begins and ends."""
        if len(self) > WORDS_KEPT:
            self.forget(WORDS_KEPT // 2)
        words = texts.flatten().dictionary_encode()  # each distinct word is looked up once
        names = words.dictionary.to_numpy(zero_copy_only=False).tolist()  # far quicker than to_pylist
        known = np.fromiter(map(self.__getitem__, names), np.int64, len(names))
        if self.new:
            self._learn()
        rows = known[words.indices.to_numpy()]
        starts = self.starts[rows]
        lengths = self.starts[rows + 1] - starts
        ends = np.append(0, np.cumsum(lengths))
        bounds = ends[np.append(0, np.cumsum(texts.value_lengths().to_numpy()))].tolist()
        places = np.arange(ends[-1], dtype=np.int32) + np.repeat((starts - ends[:-1]).astype(np.int32), lengths)
        return self.ids[places], bounds


class _ByteLetters(dict):
    """Code point -> the characters that byte-level vocabularies show its UTF-8 bytes as."""

    def __missing__(self, point: int) -> str:
        from tokenizers.pre_tokenizers import ByteLevel

        self[point] = shown = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(point))[0][0]
        return shown


@lru_cache(1)
def word_ids(path: str) -> WordIds:
    """This Python worker's word memory, which outlives a task."""
    return WordIds(path)


def compress(ids: np.ndarray, last: np.ndarray, first_rule: int, rules: np.ndarray, least: int, room: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace pairs that occur at least ``least`` times until none is left or there are ``room`` rules.

    Returns the symbols, whether each is the ``last`` of its document, which no rule crosses,
    and all rules. Each round replaces the pairs that are more frequent than those they
    overlap. A pair that is too rare stays so, hence later rounds count only pairs that were
    frequent before or have a new symbol.
    """
    live = np.flatnonzero(~last[:-1])
    while len(live) and len(rules) < room:
        pairs = ids[live].astype(np.int64) << 32 | ids[live + 1]
        if len(live) > 1 << 16:  # a count of hashes leaves out most rare pairs
            slots = (pairs * np.int64(-7046029254386353131)).view(np.uint64) >> np.uint64(46)
            frequent = (np.bincount(slots.view(np.int64), minlength=1 << 18) >= least)[slots]
            live, pairs = live[frequent], pairs[frequent]
        # Of a run of one symbol every second pair counts.
        same = (np.diff(pairs, prepend=-1) == 0) & (np.diff(live, prepend=-2) == 1)
        if same.any():
            place = np.arange(len(live))
            odd = (place - np.maximum.accumulate(np.where(same, 0, place))) % 2 == 1
            live, pairs = live[~odd], pairs[~odd]
        at, group, counts, found = _grouped(live, pairs)
        often = counts >= least
        if not often.any():
            break
        rank = np.full(len(counts), len(counts), np.int32)
        order = np.argsort(-counts, kind="stable")
        rank[order] = np.where(often[order], np.arange(len(counts)), len(counts))
        ranks = np.full(len(ids) + 2, len(counts), np.int32)
        ranks[at + 1] = own = rank[group]
        first = (own < ranks[at]) & (own < ranks[at + 2])
        uses = np.bincount(group[first], minlength=len(counts))
        chosen = np.argsort(-uses, kind="stable")[: room - len(rules)]
        chosen = np.sort(chosen[uses[chosen] >= least])
        symbol = np.full(len(counts), -1, np.int64)
        symbol[chosen] = first_rule + len(rules) + np.arange(len(chosen))
        new = np.where(first, symbol[group], -1)
        open_pairs = np.zeros(len(ids), bool)
        open_pairs[at[often[group]]] = True
        at, new = at[new >= 0], new[new >= 0]
        open_pairs[at] = open_pairs[at - (at > 0)] = True
        ids, last, keep = ids.copy(), last.copy(), np.ones(len(ids), bool)
        ids[at], last[at], keep[at + 1] = new, last[at + 1], False
        ids, last = ids[keep], last[keep]
        live = np.flatnonzero(open_pairs[keep][:-1] & ~last[:-1]) if len(chosen) else live[:0]
        rules = np.concatenate([rules, np.stack([found[chosen] >> 32, found[chosen] & 0xFFFFFFFF], 1)])
    return ids, last, rules


def _grouped(places: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The places in order of their pairs, each one's group, and every group's count and pair."""
    if not len(pairs):
        return places, places, places, pairs
    low, high = pairs & 0xFFFFFFFF, pairs >> 32
    bits = [int(x.max()).bit_length() for x in (high, low, places)]
    if sum(bits) < 64:  # plain numbers sort much faster than an order of them
        keys = np.sort((high << bits[1] | low) << bits[2] | places)
        places, pairs = keys & ((1 << bits[2]) - 1), keys >> bits[2]
        pairs = (pairs >> bits[1]) << 32 | pairs & ((1 << bits[1]) - 1)
    else:
        order = np.argsort(pairs, kind="stable")
        places, pairs = places[order], pairs[order]
    new = np.diff(pairs, prepend=-1) != 0
    starts = np.flatnonzero(new)
    return places, np.cumsum(new) - 1, np.diff(starts, append=len(pairs)), pairs[starts]


def pack(doc_ids: list[int], documents: list[np.ndarray], first_rule: int, least: int | None = None) -> bytes:
    """One shard's binary form.

    By default a pair is replaced if that saves more than the rule's own twelve bytes. Once
    the two-byte symbols run out, four-byte ones are used if the shard gets smaller with them.
    """
    sizes = np.array([len(d) for d in documents], "<i8")
    ids = np.concatenate(documents).astype(np.int32)
    last = np.zeros(len(ids), bool)
    last[np.cumsum(sizes)[sizes > 0] - 1] = True
    narrow = (1 << 16) - first_rule
    symbols, last, rules = compress(ids, last, first_rule, np.empty((0, 2), np.int64), least or 7, narrow)
    if len(rules) >= narrow:
        wide, _, more = compress(symbols, last, first_rule, rules, least or 4, (1 << 31) - first_rule)
        if narrow < 0 or 4 * len(wide) + 12 * len(more) < 2 * len(symbols) + 12 * len(rules):
            symbols, rules = wide, more
    lengths = np.ones(first_rule + len(rules), np.int64)
    for i, (a, b) in enumerate(rules.tolist(), first_rule):
        lengths[i] = lengths[a] + lengths[b]
    width = 2 if first_rule + len(rules) <= 1 << 16 else 4
    head = np.array([first_rule, len(rules), len(documents), len(symbols), width], "<u8")
    parts = (head, np.array(doc_ids, "<i8"), sizes, rules.astype("<u4"), lengths[first_rule:].astype("<u4"), symbols.astype(f"<u{width}"))
    return b"".join([MAGIC, *(p.tobytes() for p in parts)])


@dataclass
class Shard:
    """A shard read back from its binary form."""

    data: bytes

    def __post_init__(self) -> None:
        if self.data[:4] != MAGIC:
            raise ValueError("not a token shard")
        self.first_rule, rules, documents, symbols, width = np.frombuffer(self.data, "<u8", 5, 4).astype(int).tolist()
        at = 44
        read = []
        for kind, count in (("<i8", documents), ("<i8", documents), ("<u4", 2 * rules), ("<u4", rules), (f"<u{width}", symbols)):
            read.append(np.frombuffer(self.data, kind, count, at))
            at += read[-1].nbytes
        self.doc_ids, self.sizes, pairs, self.lengths, self.symbols = read
        self.pairs = pairs.reshape(-1, 2)
        self.starts = np.concatenate(([0], np.cumsum(self.sizes)))

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        if not hasattr(self, "rule_ids"):
            rows = np.arange(self.first_rule, self.first_rule + len(self.pairs))
            while (rule := rows >= self.first_rule).any():
                ends = np.cumsum(rule + 1)
                out = np.empty(ends[-1], np.int64)
                out[ends - 1] = np.where(rule, self.pairs[np.where(rule, rows - self.first_rule, 0), 1], rows)
                out[ends[rule] - 2] = self.pairs[rows[rule] - self.first_rule, 0]
                rows = out
            #: The ids of all rules in a row, after every plain id, and where each symbol's begin.
            self.rule_ids = np.concatenate([np.arange(self.first_rule), rows]).astype(np.uint32)
            self.spans = np.concatenate([np.ones(self.first_rule, np.int64), self.lengths])
            self.places = np.cumsum(self.spans) - self.spans
        spans = self.spans[symbols]
        ends = np.cumsum(spans)
        return self.rule_ids[np.arange(ends[-1]) + np.repeat(self.places[symbols] - ends + spans, spans)]

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the shard; only the symbols that cover them are expanded."""
        stop = int(self.starts[-1]) if stop is None else stop
        if stop <= start:
            return np.empty(0, np.uint32)
        if not hasattr(self, "ends"):
            rule = self.symbols >= self.first_rule
            spans = np.ones(len(self.symbols), np.int64)
            spans[rule] = self.lengths[self.symbols[rule].astype(np.int64) - self.first_rule]
            self.ends = np.cumsum(spans)
        a, b = np.searchsorted(self.ends, [start, stop - 1], "right")
        skip = start - (int(self.ends[a - 1]) if a else 0)
        return self._expand(self.symbols[a : b + 1])[skip : skip + stop - start]

    def document(self, i: int) -> np.ndarray:
        return self.ids(int(self.starts[i]), int(self.starts[i + 1]))


SHARDS = "part int, part_start long, n_ids long, shard binary"
SHARD_COLUMNS = pa.schema([("part", pa.int32()), ("part_start", pa.int64()), ("n_ids", pa.int64()), ("shard", pa.binary())])


def _encode(path: str, end_id: int, shard_tokens: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(path)
        first_rule = words.tokenizer.get_vocab_size(with_added_tokens=True)
        part, start, size = TaskContext.get().partitionId(), 0, 0
        names: list[int] = []
        documents: list[np.ndarray] = []

        def shard() -> pa.RecordBatch:
            row = {"part": part, "part_start": start, "n_ids": size, "shard": pack(names, documents, first_rule)}
            return pa.RecordBatch.from_pylist([row], SHARD_COLUMNS)

        for part_of_batch in (batch.slice(at, TEXTS) for batch in batches for at in range(0, batch.num_rows, TEXTS)):
            for name, ids in zip(part_of_batch.column(0).to_pylist(), words.encode(part_of_batch.column(1)), strict=True):
                documents.append(np.append(ids, np.int32(end_id)))
                names.append(name)
                size += len(documents[-1])
                if size >= shard_tokens:
                    yield shard()
                    start, size = start + size, 0
                    names.clear()
                    documents.clear()
        if documents:
            yield shard()

    return of


def write_shards(documents: DataFrame, tokenizer: str, end_id: int, shard_tokens: int = 1 << 19) -> DataFrame:
    """Tokenize ``documents`` (doc_id, text) into stored shards and return them.

    A null text is empty: it has the end id alone. Rows that share a doc_id follow each
    other in order of text. Rows without a doc_id are left out, for they have no place in
    the order.
    """
    ordered = (
        documents.where(F.col("doc_id").isNotNull())
        .select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    return stored(ordered.mapInArrow(_encode(tokenizer, end_id, shard_tokens), SHARDS), "token-shards")


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            shard = Shard(data.as_py())
            ids = shard.ids()
            bounds = shard.starts.tolist()
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in (shard.doc_ids, shard.starts[:-1] + start, shard.sizes, sums)],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_digests(shards: DataFrame) -> DataFrame:
    """Per document of the stored ``shards``: doc_id, start, n_tokens, ids_crc32.

    The parts' sizes, one row for each task that wrote shards, give every part its start.
    """
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))
    placed = shards.join(F.broadcast(starts), "part").select((F.col("start") + F.col("part_start")).alias("start"), "shard")
    return placed.mapInArrow(_digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Tokenize every document into shards and check them by reading the shards back.

    ``tokenizer`` is a tokenizer file; by default the 49k word one in ``TOKENIZER_DIR``.
    """
    return token_digests(table(spark, folder, "documents"), tokenizer)


def token_digests(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Shards of ``documents``, written and read back; id 2 ends each document."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_digests(write_shards(documents, tokenizer, end_id=2))
