"""Finds benchmark items in documents, paraphrases included, by latent semantic retrieval.

Benchmark items are cut into short passages of words weighted by TF-IDF, with
frequencies counted over the whole corpus. Text that is copied from document to
document counts once, so an item can't make its own words common. A randomized singular value
decomposition gives each word a place in a small latent space. Every passage of
every document is placed there too, and those close to a benchmark passage are
compared with the item word by word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexirank.llm import words

HALF = 12
STRIDE = 6
REGISTERS = 256
_ENDS_WORD = words.separators(spaces_only=False)


def _passages(item: np.ndarray) -> list[np.ndarray]:
    """Runs of two halves' words, a stride apart; a shorter item is one passage."""
    return [item[start:start + 2 * HALF] for start in range(0, max(1, len(item) - 2 * HALF + STRIDE), STRIDE)]


@dataclass
class Vocabulary:
    """Sorted hashes of the benchmark's words, with a table that rules out most other words."""

    hashes: np.ndarray

    def __post_init__(self):
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions of known words, and which words they are."""
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        word = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        known = self.hashes[word] == hashes[at]
        return at[known], word[known]


def _contexts(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """A hash for each word with the words before and after it in its row."""
    before, after = np.roll(hashes, 1), np.roll(hashes, -1)
    rows = np.flatnonzero(np.diff(firsts))
    before[firsts[rows]] = after[firsts[rows + 1] - 1] = 0
    return words.mix(words.mix(before + np.uint64(1)) + words.mix(hashes + np.uint64(2)) * np.uint64(3) + words.mix(after + np.uint64(3)) * np.uint64(5))


def _distinct(registers: np.ndarray) -> np.ndarray:
    """The number of distinct hashes that each row of HyperLogLog registers has seen."""
    size = registers.shape[1]
    estimate = 0.7213 / (1 + 1.079 / size) * size ** 2 / np.exp2(-registers.astype(float)).sum(axis=1)
    free = (registers == 0).sum(axis=1)
    return np.where((estimate <= 2.5 * size) & (free > 0), size * np.log(size / np.maximum(free, 1)), estimate)


def _context_counts(docs: DataFrame, vocabulary: Vocabulary, block: int = 1024) -> tuple[float, np.ndarray]:
    """About how many distinct contexts all words have, and each word of the vocabulary.

    A context is a word with its two neighbours. The words of a copied text have
    the same contexts in each copy, so they count once.
    """
    size = len(vocabulary.hashes)

    def run(batches):
        registers = np.zeros((size + 1, REGISTERS), np.uint8)
        flat = registers.reshape(-1)
        for batch in batches:
            for _, _, data, offsets in words.slices(batch.column(1)):
                hashes, firsts = words.word_hashes(data, offsets, _ENDS_WORD)
                contexts = _contexts(hashes, firsts)
                register = (contexts % np.uint64(REGISTERS)).astype(np.int64)
                rank = (57 - np.frexp((contexts >> np.uint64(8)).astype(float))[1]).astype(np.uint8)
                at, word = vocabulary.find(hashes)
                np.maximum.at(flat, word * REGISTERS + register[at], rank[at])
                np.maximum.at(flat, size * REGISTERS + register, rank)
        starts = range(0, size + 1, block)
        yield pa.RecordBatch.from_arrays([pa.array(starts, pa.int64()), pa.array([registers[x:x + block].tobytes() for x in starts], pa.binary())], ["start", "registers"])

    def merge(table):
        highest = np.maximum.reduce([np.frombuffer(x, np.uint8) for x in table.column("registers").to_pylist()])
        return pa.table({"start": table.column("start")[:1], "registers": pa.array([highest.tobytes()], pa.binary())})

    parts = docs.mapInArrow(run, "start long, registers binary").groupBy("start").applyInArrow(merge, "start long, registers binary").collect()
    if not parts:
        return 1.0, np.ones(size)
    counts = np.maximum(_distinct(np.concatenate([np.frombuffer(row.registers, np.uint8).reshape(-1, REGISTERS) for row in sorted(parts, key=lambda row: row.start)])), 1)
    return float(counts[size]), counts[:size]


def latent_words(passages: DataFrame, weights: np.ndarray, rank: int, rounds: int = 2, block: int = 1024) -> np.ndarray:
    """Each word's place in the space of the ``rank`` largest singular values of the passage matrix.

    ``passages`` has arrays ``words`` of word numbers. The matrix stays
    distributed: each round, tasks multiply their passages with the current
    basis and back, and the products are added up by blocks of words.
    """
    size = len(weights)
    basis = np.random.default_rng(3).standard_normal((size, min(rank, size)))

    def multiply(basis):
        def run(batches):
            product = np.zeros_like(basis)
            for batch in batches:
                for row in batch.column(0).to_pylist():
                    scale = weights[row][:, None]
                    np.add.at(product, row, scale * (scale * basis[row]).sum(axis=0))
            starts = range(0, size, block)
            yield pa.RecordBatch.from_arrays([pa.array(starts, pa.int64()), pa.array([product[x:x + block].tobytes() for x in starts], pa.binary())], ["start", "product"])

        def add(table):
            total = sum(np.frombuffer(x, np.float64) for x in table.column("product").to_pylist())
            return pa.table({"start": table.column("start")[:1], "product": pa.array([total.tobytes()], pa.binary())})

        parts = passages.mapInArrow(run, "start long, product binary").groupBy("start").applyInArrow(add, "start long, product binary")
        return np.concatenate([np.frombuffer(row.product).reshape(-1, basis.shape[1]) for row in sorted(parts.collect(), key=lambda row: row.start)])

    for _ in range(rounds):
        basis, _ = np.linalg.qr(multiply(basis))
    _, turn = np.linalg.eigh(basis.T @ multiply(basis))
    return (basis @ turn[:, ::-1]).astype(np.float32)


def _coverage(sizes: np.ndarray, halves: np.ndarray, half: np.ndarray, weights: np.ndarray, usual: float) -> np.ndarray:
    """For the passage that starts at each half, how much of its length as a vector is in known words.

    A word that the benchmark doesn't have weighs ``usual``.
    """
    place = np.arange(halves.sum()) - np.repeat(np.cumsum(halves) - halves, halves)
    words_in = np.clip(np.repeat(sizes, halves) - place * HALF, 0, HALF)
    known = np.bincount(half, weights ** 2, minlength=len(place))
    strange = (words_in - np.bincount(half, minlength=len(place))) * usual ** 2
    known, strange = (x + np.append(x[1:], 0) for x in (known, strange))
    return np.sqrt(known / np.maximum(known + strange, 1e-9))


def common_share(masks: dict[int, int], length: int, text: list[int]) -> float:
    """The longest common subsequence of an item and a text, as a share of the item's words.

    ``masks`` has for each word of the item the bits of its positions.
    """
    full = (1 << length) - 1
    free = full
    for word in text:
        if found := free & masks.get(word, 0):
            free = (free + found | free - found) & full
    return 1 - free.bit_count() / length


def _masks(item: list[int]) -> dict[int, int]:
    masks: dict[int, int] = {}
    for at, word in enumerate(item):
        masks[word] = masks.get(word, 0) | 1 << at
    return masks


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", rank: int = 128,
                         cosine: float = 0.5, same: float = 0.8, paraphrase: float = 0.6, answer_words: int = 8) -> DataFrame:
    """One row per document and benchmark item that it contains: both ids, cosine and common.

    ``cosine`` is that of the closest passage, scaled down for words that the
    benchmark lacks; ``common`` is the longest common subsequence of words near the passage, as
    a share of the item's words. An item counts as contained from ``same`` on,
    or from ``paraphrase`` on if its answer, the last ``answer_words`` words,
    is there as well. Null texts and texts without words match nothing. All
    items are held in each task, so the benchmark must fit in memory; the
    corpus is only scanned, twice.
    """
    spark = docs.sparkSession
    text = docs.select(F.col(id_col).cast("long").alias("id"), F.lower(F.col(text_col).cast("string")).alias("text"))
    result = f"`{id_col}` long, `{item_col}` long, cosine double, common double"
    items = {}
    for row in benchmark.select(item_col, "text").filter("text is not null").toLocalIterator():
        data = np.frombuffer(row.text.lower().encode(), np.uint8)
        hashes, _ = words.word_hashes(data, np.array([0, len(data)]), _ENDS_WORD)
        if len(hashes):
            items[row[item_col]] = hashes
    if not items:
        return spark.createDataFrame([], result)
    vocabulary = Vocabulary(np.unique(np.concatenate(list(items.values()))))
    total, counts = _context_counts(text, vocabulary)
    weights = np.log1p(total / (2 * HALF * counts))
    rising = np.argsort(weights)
    below = np.cumsum(counts[rising])
    usual = float(weights[rising[np.searchsorted(below, below[-1] / 2)]])

    numbers, cut = [], []
    for item, hashes in items.items():
        for passage in _passages(np.searchsorted(vocabulary.hashes, hashes)):
            numbers.append(item)
            cut.append(passage)
    place = latent_words(spark.createDataFrame([(x.tolist(),) for x in cut], "words array<long>"), weights, rank)
    place = np.ascontiguousarray(place * weights[:, None], np.float32)
    known = np.stack([place[x].sum(axis=0) for x in cut])
    known /= np.maximum(np.linalg.norm(known, axis=1, keepdims=True), 1e-9)
    shared = spark.sparkContext.broadcast((vocabulary, weights, usual, place, known.T.copy(), np.array(numbers),
                                           {item: (len(x), _masks(x.tolist()), _masks(x[-answer_words:].tolist())) for item, x in items.items()}))

    def run(batches):
        vocabulary, weights, usual, place, known, numbers, items = shared.value
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, _, data, offsets in words.slices(batch.column(1)):
                hashes, firsts = words.word_hashes(data, offsets, _ENDS_WORD)
                at, word = vocabulary.find(hashes)
                doc = np.searchsorted(firsts, at, "right") - 1
                halves = -(-np.diff(firsts) // HALF) + 1
                first_half = np.cumsum(halves) - halves
                half = first_half[doc] + (at - firsts[doc]) // HALF
                covered = _coverage(np.diff(firsts), halves, half, weights[word], usual)
                wanted = covered >= cosine
                telling = (wanted | np.append(False, wanted[:-1]))[half]
                at, word, doc, half = at[telling], word[telling], doc[telling], half[telling]
                used, begins = np.unique(half, return_index=True)
                if not len(used):
                    continue
                sums = np.add.reduceat(place[word], begins, axis=0)
                follows = np.append(used[1:] == used[:-1] + 1, False)
                sums[:-1] += sums[1:] * follows[:-1, None]
                best: dict[tuple[int, int], tuple[float, float]] = {}
                tried = set()
                enough = np.flatnonzero(wanted[used])
                for some in (enough[x:x + 2048] for x in range(0, len(enough), 2048)):
                    near = sums[some] @ known / np.maximum(np.linalg.norm(sums[some], axis=1, keepdims=True), 1e-9)
                    near *= covered[used[some]][:, None]
                    for window, passage in zip(*np.nonzero(near >= cosine)):
                        row, middle = doc[begins[some[window]]], at[begins[some[window]]]
                        item = int(numbers[passage])
                        length, masks, answer = items[item]
                        if (middle, item) in tried or best.get((row, item), (0, 0))[1] >= 1:
                            continue
                        tried.add((middle, item))
                        region = hashes[max(firsts[row], middle - length - HALF):min(firsts[row + 1], middle + length + 2 * HALF)].tolist()
                        common = common_share(masks, length, region)
                        if common >= same or common >= paraphrase and common_share(answer, min(length, answer_words), region) >= 0.99:
                            best[row, item] = max(best.get((row, item), (0, 0)), (float(near[window, passage]), common), key=lambda x: x[1])
                rows = [(ids[first + row], item, *found) for (row, item), found in best.items()]
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.float64(), pa.float64()))], ["a", "b", "c", "d"])

    return text.mapInArrow(run, result)
