"""Packs tokenized documents into training sequences by minimum bin slack.

Only the number of pieces of each length matters for the plan, so planning
takes the same few thousand counts for any corpus. Each sequence starts with
the longest piece left; a bit set of reachable sums then finds the pieces that
fill the rest best, and the same choice is repeated while its lengths last.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexirank.llm import words
from lexirank.llm.storage import stage


def best_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` as far as possible; ``counts`` lists long pieces first."""
    sums, used = [1], []
    for length, count in counts.items():
        left, step = min(count, room // length), 1
        if left <= 0:
            continue
        reached = sums[-1]
        while left > 0:
            reached |= reached << min(step, left) * length
            left, step = left - step, step * 2
        sums.append(reached & (2 << room) - 1)
        used.append(length)
        if sums[-1] >> room:
            break
    total, chosen = sums[-1].bit_length() - 1, {}
    for before, length in zip(sums[-2::-1], reversed(used)):
        while not before >> total & 1:
            total -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


def plan(counts: dict[int, int], capacity: int, slack: int) -> tuple[list[tuple[int, ...]], dict[int, int], int]:
    """Where the pieces of each length go.

    Returns rows (length, first piece, first sequence, pieces in each sequence,
    offset), the number of pieces of each length that stay whole, and the
    number of sequences. If the best fill leaves more than ``slack`` free,
    pieces of the longest length are left to be cut.
    """
    left = {length: counts[length] for length in sorted(counts, reverse=True) if counts[length]}
    taken, rows, sequences = dict.fromkeys(left, 0), [], 0
    while left:
        longest = next(iter(left))
        left[longest] -= 1
        chosen = best_fill(left, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        if sum(length * count for length, count in chosen.items()) < capacity - slack:
            del left[longest]
            continue
        times, offset = min(left[length] // count for length, count in chosen.items()), 0
        for length, count in chosen.items():
            rows.append((length, taken[length], sequences, count, offset))
            offset += length * count
            taken[length] += times * count
            left[length] -= times * count
            if not left[length]:
                del left[length]
        sequences += times
    return rows, taken, sequences


def _powers(length: int) -> list[int]:
    """The powers of two that add up to ``length``, largest first."""
    return [1 << bit for bit in reversed(range(length.bit_length())) if length >> bit & 1]


def _encode_words(encoder, ends: np.ndarray, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words, and how many each has.

    Words of letters alone are encoded in one call: each ends with the only
    token of ``ends`` in it. If the counts disagree, as with a vocabulary that
    doesn't mark word ends, each word is encoded alone, like all other words.
    """
    plain = np.fromiter(map(str.isalpha, texts), bool, len(texts))
    joined = encoder.encode_batch_fast([" ".join(text for text, fits in zip(texts, plain) if fits)], add_special_tokens=False)[0]
    first = np.array(joined.ids, np.uint32)
    last = np.flatnonzero(ends[first])
    if len(last) != plain.sum():
        plain[:], first, last = False, first[:0], last[:0]
    each = [x.ids for x in encoder.encode_batch_fast([text for text, fits in zip(texts, plain) if not fits], add_special_tokens=False)]
    sizes = np.empty(len(texts), np.int64)
    sizes[plain], sizes[~plain] = np.diff(last, prepend=-1), [len(ids) for ids in each]
    pool = np.empty(sizes.sum(), np.uint32)
    of_plain = np.repeat(plain, sizes)
    pool[of_plain], pool[~of_plain] = first, np.fromiter((i for ids in each for i in ids), np.uint32)
    return pool, sizes


def _hash_as_written(hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, opens: np.ndarray) -> None:
    """Gives each spelling of a word with one of the bytes in ``opens`` a hash of its own.

    Other words share theirs with those that differ in case alone, as the
    tokenizer gives them equal ids. Its added tokens hold only as written.
    """
    for word in np.unique(np.searchsorted(starts, np.flatnonzero(opens[data]), "right") - 1):
        hashes[word] = int.from_bytes(hashlib.blake2b(data[starts[word]:ends[word]], digest_size=8).digest(), "little")


def _encode(tokenizer: str, end_id: int, capacity: int, keep_ids: bool):
    """Tokenizes texts and cuts each into full windows and a rest, numbered by length within the task."""
    def run(batches: Iterator[pa.RecordBatch]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        encoder, part, seen = Tokenizer.from_str(tokenizer), TaskContext.get().partitionId(), {}
        ends_token = np.zeros(encoder.get_vocab_size(), bool)
        ends_token[[i for token, i in encoder.get_vocab().items() if token.endswith("</w>")]] = True
        ends_word, opens = words.separators(spaces_only=True), np.zeros(256, bool)
        opens[[token.content.encode()[0] for token in encoder.get_added_tokens_decoder().values() if token.content]] = True
        for batch in batches:
            for first, last, data, offsets in words.slices(batch.column(1), 1 << 23, 1 << 16):
                starts, ends, firsts = words.spans(data, offsets, ends_word)
                hashes = words.hash_spans(data, starts, ends)
                _hash_as_written(hashes, data, starts, ends, opens)
                _, where, word = np.unique(hashes, return_index=True, return_inverse=True)
                texts = [data[start:end].tobytes().decode() for start, end in zip(starts[where], ends[where])]
                pool, sizes = _encode_words(encoder, ends_token, texts)
                pool, sizes = np.append(pool, np.uint32(end_id)), np.append(sizes, 1)
                begins, word = np.cumsum(sizes) - sizes, np.insert(word, firsts[1:], len(texts))
                size = sizes[word]
                upto = np.concatenate([[0], np.cumsum(size)])
                ids = pool[np.arange(upto[-1]) + np.repeat(begins[word] - upto[:-1], size)].tobytes()
                limits = upto[firsts + np.arange(len(firsts))].tolist()
                rows = []
                for doc, low, high in zip(batch.column(0).slice(first, last - first).to_pylist(), limits, limits[1:]):
                    for start in range(0, high - low, capacity):
                        length = min(capacity, high - low - start)
                        piece = ids[4 * (low + start):4 * (low + start + length)]
                        cuts, at = [], 0
                        for power in _powers(length):
                            cuts.append(zlib.crc32(piece[4 * at:4 * (at + power)]))
                            at += power
                        rows.append((doc, start, length, zlib.crc32(piece), cuts, high - low, part, seen.get(length, 0), piece if keep_ids else None))
                        seen[length] = seen.get(length, 0) + 1
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), _PIECES.types)], schema=_PIECES)

    return run


_PIECES = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("crc", pa.int64()), ("cuts", pa.list_(pa.int64())),
                     ("doc_tokens", pa.int64()), ("part", pa.int64()), ("nth", pa.int64()), ("ids", pa.binary())])


def _place(rows: list[tuple[int, ...]], whole: dict[int, int], counts: dict[int, int], sequences: int, capacity: int):
    """Gives each piece its sequence and offset; pieces left by the plan are cut into powers of two.

    Powers of two, largest first, fill sequences without gaps.
    """
    table = np.array(sorted(rows) or np.zeros((0, 5)), np.int64).reshape(-1, 5)
    keys = table[:, 0] << 48 | table[:, 1]
    cut_first, token = {}, sequences * capacity
    for power in _powers(2 * capacity - 1):
        for length, count in counts.items():
            if length & power and count > whole[length]:
                cut_first[power, length] = token
                token += power * (count - whole[length])

    def run(batches):
        for batch in batches:
            out = []
            for doc, start, length, crc, cuts, total, nth, ids in zip(*(x.to_pylist() for x in batch.columns)):
                if nth < whole[length]:
                    _, first, sequence, count, offset = table[np.searchsorted(keys, length << 48 | nth, "right") - 1].tolist()
                    turn, place = divmod(nth - first, count)
                    out.append((doc, start, length, crc, total, sequence + turn, offset + place * length, ids))
                    continue
                at = 0
                for power, part_crc in zip(_powers(length), cuts):
                    sequence, offset = divmod(cut_first[power, length] + (nth - whole[length]) * power, capacity)
                    out.append((doc, start + at, power, part_crc, total, sequence, offset, ids and ids[4 * at:4 * (at + power)]))
                    at += power
            kinds = [pa.int64()] * 7 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], kind) for i, kind in enumerate(kinds)], [f"c{i}" for i in range(8)])

    return run


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 4096, end_id: int = 2,
         slack: int = 16, keep_ids: bool = False) -> DataFrame:
    """One row per piece of a document, with its place in the packed sequences.

    A document is the ids of its text and ``end_id``; a null text is empty.
    Documents longer than ``capacity`` (a power of two) are cut into full
    sequences and a rest. Rests are packed whole as long as a sequence wastes
    at most ``slack`` ids; the others are cut into powers of two, which leave
    at most the last sequence short. ``start`` counts the document's ids before the
    piece; with ``keep_ids``, ``ids`` has the piece's ids as little-endian
    32-bit numbers. Rows that repeat an id are separate documents.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    text = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    pieces = stage(text.mapInArrow(_encode(tokenizer, end_id, capacity, keep_ids),
                                   "id long, start long, length long, crc long, cuts array<long>, doc_tokens long, part long, nth long, ids binary"), "pieces")
    by_part = stage(pieces.groupBy("length", "part").agg(F.count("*").alias("count")), "lengths")
    counts = {row.length: row.count_ for row in by_part.groupBy("length").agg(F.sum("count").alias("count_")).toLocalIterator()}
    earlier = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    numbered = (pieces.join(by_part.select("length", "part", earlier.alias("before")), ["length", "part"])
                .select("id", "start", "length", "crc", "cuts", "doc_tokens", (F.col("nth") + F.col("before")).alias("nth"), "ids"))
    rows, whole, sequences = plan(counts, capacity, slack)
    placed = numbered.mapInArrow(
        _place(rows, {length: whole.get(length, 0) for length in counts}, counts, sequences, capacity),
        f"`{id_col}` long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary")
    return placed if keep_ids else placed.drop("ids")
