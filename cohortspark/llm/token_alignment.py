"""Alignment of the tokens of two tokenizers, for all documents of a corpus.

Both tokenizers cut the same bytes. Neither joins two words, so each word of a
batch is encoded once. Where a token of each ends at the same
byte, the text is cut into groups; the tokens of a group are linked with each
other. The ends are merged in lockstep: one array holds the positions in both
token lists for every document of a batch, each step advances all of them by a
token, writes down the groups that end there, and drops finished documents.

How many documents of the corpus link two token ids tells how well one token
stands for the other.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortspark.llm.word_arrays import slices
from cohortspark.session import scratch_dir

A_FILE, B_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Groups with more possible pairs than this have their repeated ids counted first.
MANY_PAIRS = 4_096
BROADCAST_PAIRS = 2_000_000
#: Texts are aligned in slices of this size; words are kept until there are this many.
SLICE_BYTES, MOST_WORDS = 1 << 20, 200_000
#: Long texts are merged in parts of this many words.
WORDS_AT_ONCE = 256
SPACE_MARK = "\u2581"
#: First bytes of white-space characters.
MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3])
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def picked(values: np.ndarray, before: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` numbered ``which``, joined, and the end of each; run k goes from ``before[k]`` to ``before[k + 1]``."""
    lengths = np.diff(before)[which]
    ends = np.cumsum(lengths)
    return values[np.repeat(before[:-1][which] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)], ends


def appended(runs: tuple[np.ndarray, np.ndarray], parts: list) -> tuple[np.ndarray, np.ndarray]:
    """``runs`` (values, before) with the runs in ``parts`` after them."""
    ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
    values = np.fromiter(chain.from_iterable(parts), np.int64, ends[-1] if parts else 0)
    return np.r_[runs[0], values], np.r_[runs[1], runs[1][-1] + ends]


NO_RUNS = np.zeros(0, np.int64), np.zeros(1, np.int64)


def byte_level_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenizerPair:
    """Encoders A (byte-level) and B (pieces) from the contents of their files, with the bytes of each token."""

    def __init__(self, a_file: bytes, b_file: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        self.a = Tokenizer.from_str(a_file.decode())
        self.a.encode_special_tokens = True
        alphabet = byte_level_alphabet()
        tokens = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(alphabet[c] for c in t) if set(t) <= alphabet.keys() else t.encode() for t in tokens]
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_file)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace(SPACE_MARK, " ").encode() for i, p in enumerate(pieces)]
        #: No piece of B goes on after a space, so that words can be encoded one by one.
        self.by_word = not any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces)
        self.forget()

    def forget(self) -> None:
        """Drops the encoded words: their numbers, their ids in A and B, and whether both give back the word."""
        self.known: dict[bytes, int] = {}
        self.a_ids = self.b_ids = NO_RUNS
        self.exact = np.zeros(0, bool)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each word; a word starts with a space, and is encoded when it is new."""
        if len(self.known) > MOST_WORDS:
            self.forget()
        new = [w for w in words if w not in self.known]
        if new:
            texts = [w.decode() for w in new]
            a_ids = [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]
            b_ids = self.b.encode([t[1:] for t in texts], num_threads=1)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.a_ids, self.b_ids = appended(self.a_ids, a_ids), appended(self.b_ids, b_ids)
            a, b = self.a_bytes, self.b_bytes
            self.exact = np.r_[self.exact, [b"".join([a[i] for i in x]) == w == b"".join([b[i] for i in y]) for w, x, y in zip(new, a_ids, b_ids)]]
        return np.array([self.known[w] for w in words], np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For A and for B, the ids of all texts, the place of each text in them, and places to start merging from.

        Texts that are empty or not given back by both have no ids. Long texts
        are merged from several places, all at the start of a word.
        """
        rows = np.arange(len(offsets) - 1)
        spaced = np.full(len(data) + len(rows), ord(" "), np.uint8)
        spaced[np.arange(len(data)) + np.repeat(rows + 1, np.diff(offsets))] = data
        starts = offsets[:-1] + rows
        breaks = np.zeros(len(spaced), bool)
        if self.by_word:
            # White space next to a space may share a token with it.
            breaks[1:-1] = (spaced[1:-1] == 32) & (spaced[:-2] != 32) & ~MAY_BE_SPACE[spaced[2:]]
            breaks[starts[1:] - 1] = False
        breaks[starts] = True
        begins = np.flatnonzero(breaks)
        ends = pa.py_buffer(np.r_[begins, len(spaced)])
        words = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, ends, pa.py_buffer(spaced)]).dictionary_encode()
        words = self.numbers(words.dictionary.to_pylist())[words.indices.to_numpy()]
        row = np.searchsorted(starts, begins, "right") - 1
        used = np.diff(offsets) > 0
        used[row[~self.exact[words]]] = False
        words, row = words[used[row]], row[used[row]]
        before = np.searchsorted(row, np.arange(len(rows) + 1))
        from_word, out = np.flatnonzero((np.arange(len(words)) - before[row]) % WORDS_AT_ONCE == 0), []
        for runs in (self.a_ids, self.b_ids):
            ids, places = picked(*runs, words)
            places = np.r_[0, places]
            out.append((ids, places[before], places[from_word]))
        return out


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, a_from: np.ndarray, b_from: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last A and the last B token of every group, in text order.

    ``a_from`` and ``b_from`` are the tokens to start from, where a token of each begins.
    """
    a, b, last, cuts = a_from, b_from, np.r_[a_from[1:], len(a_ends)], []
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        cut = a_end == b_end
        cuts.append((a[cut], b[cut]))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < last
        if not going.all():
            a, b, last = a[going], b[going], last[going]
    a_last, b_last = (np.sort(np.concatenate(c)) for c in zip(*cuts)) if cuts else (a, b)
    return a_last, b_last


def products(begins: np.ndarray, counts: np.ndarray, others: np.ndarray, other_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every group, each of its ``counts`` places from ``begins`` with each of its places from ``others``, and the group."""
    sizes = counts * other_counts
    group = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return begins[group] + at // other_counts[group], others[group] + at % other_counts[group], group


def linked(a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, documents: np.ndarray, sizes: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, id pair, links) of each pair of ids linked in a document; a pair is a * (size of B) + b."""
    a_count, b_count = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
    a_first, b_first = a_last + 1 - a_count, b_last + 1 - b_count
    many = a_count * b_count > MANY_PAIRS
    i, j, group = products(a_first[~many], a_count[~many], b_first[~many], b_count[~many])
    pairs, links = np.unique((documents[~many][group] * sizes[0] + a[i]) * sizes[1] + b[j], return_counts=True)
    for g in np.flatnonzero(many):
        (x, n), (y, m) = (np.unique(ids[f : f + c], return_counts=True) for ids, f, c in ((a, a_first[g], a_count[g]), (b, b_first[g], b_count[g])))
        more = ((documents[g] * sizes[0] + x)[:, None] * sizes[1] + y).ravel()
        pairs, place = np.unique(np.r_[pairs, more], return_inverse=True)
        links = np.bincount(place, np.r_[links, (n[:, None] * m).ravel()]).astype(np.int64)
    return *np.divmod(pairs, sizes[0] * sizes[1]), links


def written_groups(a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, numbers: tuple[np.ndarray, np.ndarray]) -> tuple[bytes, np.ndarray]:
    """All groups as text, each ``a1,a2|b1;``, and the end of each in it. ``numbers`` are runs that spell each id and a comma."""
    before_a, before_b = np.r_[0, b_last + 1], a_last + 1
    ids = np.empty(len(a) + len(b), np.int64)
    ids[np.arange(len(a)) + np.repeat(before_a[:-1], np.diff(a_last, prepend=-1))] = a
    ids[np.arange(len(b)) + np.repeat(before_b, np.diff(b_last, prepend=-1))] = b
    text, ends = picked(*numbers, ids)
    text[ends[a_last + before_a[:-1]] - 1] = ord("|")
    group_ends = ends[b_last + before_b]
    text[group_ends - 1] = ord(";")
    return text.tobytes(), group_ends


class Aligner:
    """Aligns slices of texts and gives one row of results for each text."""

    def __init__(self, a_file: bytes, b_file: bytes) -> None:
        self.pair = TokenizerPair(a_file, b_file)
        self.sizes = [np.array([len(t) for t in tokens]) for tokens in (self.pair.a_bytes, self.pair.b_bytes)]
        digits, before = appended(NO_RUNS, [b"%d," % i for i in range(max(map(len, self.sizes)))])
        self.numbers = digits.astype(np.uint8), before

    def columns(self, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        """n_a, n_b, n_groups, n_links, groups and pairs of each text."""
        rows = np.arange(len(offsets))
        (a, a_before, a_from), (b, b_before, b_from) = self.pair.encode(data, offsets)
        a_last, b_last = lockstep(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b]), a_from, b_from)
        documents = np.searchsorted(a_before, a_last, "right") - 1
        document, pairs, links = linked(a, b, a_last, b_last, documents, (len(self.sizes[0]), len(self.sizes[1])))
        text, ends = written_groups(a, b, a_last, b_last, self.numbers)
        groups_before = np.searchsorted(documents, rows)
        text_at = np.r_[0, ends][groups_before]
        return [
            pa.array(np.diff(a_before)), pa.array(np.diff(b_before)), pa.array(np.diff(groups_before)),
            pa.array(np.bincount(document, links, len(rows) - 1).astype(np.int64)),
            pa.array([text[x : max(x, y - 1)].decode() for x, y in zip(text_at, text_at[1:])], pa.string()),
            pa.ListArray.from_arrays(
                pa.array(np.searchsorted(document, rows), pa.int32()), pa.StructArray.from_arrays([pa.array(pairs), pa.array(links)], ["pair", "links"])),
        ]


@lru_cache(maxsize=1)
def loaded(a_file: bytes, b_file: bytes) -> Aligner:
    """An aligner that later tasks of the same worker reuse."""
    return Aligner(a_file, b_file)


def aligner(a_file: bytes, b_file: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for data, offsets in slices(batch["text"], SLICE_BYTES):
                columns = loaded(a_file, b_file).columns(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(done, len(columns[0])), *columns], ["doc_id", *COUNTS, "groups", "pairs"])
                done += len(columns[0])

    return align


def aligned_tokens(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups, pairs) for each row of ``docs`` (doc_id, text).

    ``tokenizers`` is the folder of the two vocabulary files, by default that
    named by TOKENIZER_DIR. ``groups`` writes the ids of each group in order,
    ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds each linked pair of ids once, as
    a * (size of vocabulary B) + b, with its number of links in the document.

    Texts that are null or empty, or that a tokenizer changes (such as those
    with U+2581), have no tokens: zeros, an empty string and no pairs. Rows
    that repeat an id stay rows of their own. An empty table gives no rows.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = []
    for name in (A_FILE, B_FILE):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<struct<pair: long, links: long>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(aligner(*files), schema)


def with_pair_counts(links: DataFrame, pairs: DataFrame, most: int = BROADCAST_PAIRS) -> DataFrame:
    """``links`` joined with ``pairs`` (pair, documents, best).

    All pairs are broadcast if there are at most ``most``. Of more, those are
    broadcast that more than sum(documents) / ``most`` documents have, which
    can't be over ``most`` pairs; the others are rare, so that no task of a
    shuffled join gets many rows of one pair.
    """
    total = pairs.agg(F.count("*").alias("n"), F.sum("documents").alias("documents")).first()
    if total["n"] <= most:
        return links.join(F.broadcast(pairs), "pair")
    common = F.col("documents") > total["documents"] / most
    frequent, rare = F.broadcast(pairs.where(common)), pairs.where(~common)
    return links.join(frequent, "pair").unionByName(links.join(frequent, "pair", "left_anti").join(rare, "pair"))


def alignment_report(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for each row of ``docs``.

    The count of a pair of ids is the number of documents that link it.
    ``count_sum`` adds the counts over all links; ``n_best`` is the number of
    links whose count is the highest that their A id has with any B id.
    Documents without tokens have zeros and an empty ``groups_sha256``.
    """
    spark, folder = docs.sparkSession, scratch_dir(docs.sparkSession, "aligned-tokens")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    found = aligned_tokens(docs, tokenizers).select(F.monotonically_increasing_id().alias("row"), "doc_id", *COUNTS, digest, "pairs")
    found.write.parquet(folder)
    found = spark.read.parquet(folder)

    width = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], B_FILE)).get_piece_size()
    counted = found.select(F.explode("pairs.pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    highest = counted.groupBy(F.expr(f"pair div {width}").alias("a")).agg(F.max("documents").alias("highest"))
    pairs = counted.join(highest, F.expr(f"pair div {width}") == F.col("a")).select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))
    pairs_folder = scratch_dir(spark, "token-pairs")
    pairs.write.parquet(pairs_folder)

    sums = with_pair_counts(found.select("row", F.inline("pairs")), spark.read.parquet(pairs_folder)).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links"))).alias("n_best"), F.sum(F.col("links") * F.col("documents")).alias("count_sum"))
    return found.join(sums, "row", "left").select(
        "doc_id", *COUNTS, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")], "groups_sha256")
