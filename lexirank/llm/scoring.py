"""Scores texts with a language model held as a weighted backoff automaton.

A state is the run of words just read, as far as the learned texts have it.
It has an arc for each word that they have after that run, and a failure arc,
with a weight, to the state of a run shorter by its first word. Below all runs,
each word has a probability of its own. Reading a text from left to right adds
up the log-probabilities of the arcs taken.

Runs of up to ``order`` words (n-grams) are counted over all learned texts, in
a table spread over many tasks by hashes. Each block of texts is joined with
the counts of its own runs, which are all the arcs that it can take.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexirank.llm import words
from lexirank.llm.storage import stage

END = np.uint64(1)
PART_BYTES = 8 << 20
_ENDS_WORD = words.separators(spaces_only=True)
_TEXTS = "id long, text string, held_out boolean, block long"
_RUNS = "size int, part long, runs binary, counts binary"


def _tokens(column: pa.Array):
    """Yields hashes of some rows' words, with an end after each row's, and where each row begins in them."""
    for _, _, data, offsets in words.slices(column, 1 << 21, 1 << 16):
        hashes, firsts = words.word_hashes(data, offsets, _ENDS_WORD)
        yield np.insert(hashes, firsts[1:], END), firsts + np.arange(len(firsts))


def _runs(tokens: np.ndarray, firsts: np.ndarray, order: int):
    """For each size up to ``order``: where a run of that size ends, and its hash.

    A text's first word follows an end. No run reaches back beyond that end.
    """
    place = np.arange(len(tokens)) - np.repeat(firsts[:-1], np.diff(firsts))
    run = tokens
    yield np.arange(len(tokens)), run
    for size in range(2, order + 1):
        before = np.roll(run, 1)
        if size == 2:
            before[:1] = END
        run = words.mix(words.mix(before + np.uint64(size)) * np.uint64(3) + tokens)
        at = np.flatnonzero(place >= size - 2)
        yield at, run[at]


def _blocks(order: int, part_bits: int, block_bytes: int):
    """Gives rows that are read together a block number, and adds rows with each block's distinct runs and their counts.

    The runs of a block are sorted, and cut into parts by their first bits.
    """
    def counted(block, found):
        tokens = np.concatenate([x for x, _, _ in found])
        ends = np.cumsum([0, *(len(x) for x, _, _ in found)])
        firsts = np.concatenate([*(first[:-1] + at for (_, first, _), at in zip(found, ends)), ends[-1:]])
        learn = np.repeat(np.concatenate([x for _, _, x in found]), np.diff(firsts))
        rows = []
        for size, (at, runs) in enumerate(_runs(tokens, firsts, order), 1):
            distinct, where = np.unique(runs, return_inverse=True)
            counts = np.bincount(where, learn[at], len(distinct)).astype(np.uint32)
            parts, begins = np.unique(distinct >> np.uint64(64 - part_bits), return_index=True)
            rows += [(size, int(part), distinct[a:b].tobytes(), counts[a:b].tobytes()) for part, a, b in zip(parts, begins, [*begins[1:], len(distinct)])]
        columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int32(), pa.int64(), pa.binary(), pa.binary()))]
        none = [pa.nulls(len(rows), kind) for kind in (pa.int64(), pa.string(), pa.bool_())]
        return pa.RecordBatch.from_arrays([*none, pa.array(np.full(len(rows), block)), *columns], names)

    names = ["id", "text", "held_out", "block", "size", "part", "runs", "counts"]

    def run(batches):
        block, filled, found = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            first, learn = 0, ~batch.column(2).to_numpy(zero_copy_only=False)
            for tokens, firsts in _tokens(batch.column(1)):
                some = batch.slice(first, len(firsts) - 1)
                none = [pa.nulls(len(some), kind) for kind in (pa.int32(), pa.int64(), pa.binary(), pa.binary())]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(np.full(len(some), block)), *none], names)
                found.append((tokens, firsts, learn[first:first + len(some)]))
                first += len(some)
                _, offsets = words.utf8(some.column(1))
                filled += int(offsets[-1] - offsets[0]) + len(some)
                if filled >= block_bytes:
                    yield counted(block, found)
                    block, filled, found = block + 1, 0, []
        if found:
            yield counted(block, found)

    return run


def _add_up(table: pa.Table) -> pa.Table:
    """For one part of the runs of one size: how often all learned texts have each run, for each block that asked."""
    runs = [np.frombuffer(x, np.uint64) for x in table.column("runs").to_pylist()]
    counts = np.concatenate([np.frombuffer(x, np.uint32) for x in table.column("counts").to_pylist()])
    known, where = np.unique(np.concatenate(runs), return_inverse=True)
    totals = np.bincount(where, counts, len(known)).astype(np.int64)
    answers = np.split(totals[where], np.cumsum([len(x) for x in runs])[:-1])
    once = np.arange(len(runs)) == 0
    return pa.table([table.column("block"), table.column("size"), table.column("part"), pa.array([x.tobytes() for x in answers], pa.binary()),
                     pa.array(once * totals.sum()), pa.array(once * np.count_nonzero(totals))], ["block", "size", "part", "totals", "tokens", "kinds"])


def _traverse(order: int, total: int, distinct: int, prior: float):
    """Scores the texts of a block with the counts of its runs.

    A state depends on the last words alone, so the steps of all texts are taken
    at once. With c the count of a word after a state's run, n that of the run
    and p the word's probability after the shorter run, the arc has
    (c + prior * p) / (n + prior), and the failure arc prior / (n + prior).
    """
    def run(texts: pa.Table, counted: pa.Table) -> pa.Table:
        found = list(_tokens(texts.column("text").combine_chunks()))
        ends = np.cumsum([0, *(len(x) for x, _ in found)])
        tokens = np.concatenate([x for x, _ in found])
        firsts = np.concatenate([*(first[:-1] + at for (_, first), at in zip(found, ends)), ends[-1:]])
        answers = {(size, part): x for size, part, x in zip(*(counted.column(x).to_pylist() for x in ("size", "part", "totals")))}
        sums, before = [], None
        for size, (at, runs) in enumerate(_runs(tokens, firsts, order), 1):
            totals = np.frombuffer(b"".join(answers[key] for key in sorted(answers) if key[0] == size), np.int64)
            counts = np.zeros(len(tokens), np.int64)
            counts[at] = totals[np.unique(runs, return_inverse=True)[1]]
            if size == 1:
                chance = (counts + 0.5) / (total + 0.5 * (distinct + 1))
                sums = [np.add.reduceat(x, firsts[:-1]) for x in ((counts > 0).astype(np.int64), np.log10(chance))]
            else:
                chance[at] = ((counts + prior * chance) / (np.roll(before, 1) + prior))[at]
            before = counts
        return pa.table([texts.column("id"), texts.column("held_out"), pa.array(np.diff(firsts)), pa.array(sums[0]), pa.array(np.full(len(texts), total)),
                         pa.array(sums[1]), pa.array(np.add.reduceat(np.log10(chance), firsts[:-1]))],
                        ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return run


def score_texts(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text", order: int = 3, prior: float = 200.0, block_bytes: int = 8 << 20) -> DataFrame:
    """One row per document: id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    The model learns from all documents for which the condition ``held_out``
    is not true. Tokens are runs of anything but white space, in lower case, and
    one end; a null text has only the end. ``base_score`` is the log10
    probability by single words with 0.5 added to each count, ``score`` that of
    the automaton, whose states are runs of up to ``order`` - 1 words. ``prior``
    is how many occurrences of a run the shorter run's probabilities weigh as
    much as. If nothing is learned, all words are one unknown word, with
    probability 1. Runs are told apart by 64-bit hashes.
    """
    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = plain.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    part_bits = max(1, int(size // PART_BYTES).bit_length())
    both = stage(plain.mapInArrow(_blocks(order, part_bits, block_bytes), f"{_TEXTS}, {_RUNS}"), "blocks")
    counted = stage(both.filter("size is not null").select("block", "size", "part", "runs", "counts").groupBy("size", "part")
                    .applyInArrow(_add_up, "block long, size int, part long, totals binary, tokens long, kinds long"), "counts")
    total, distinct = (x or 0 for x in counted.filter("size = 1").agg(F.sum("tokens"), F.sum("kinds")).first())
    texts = both.filter("size is null").select("id", "text", "held_out", "block")
    scored = texts.groupBy("block").cogroup(counted.select("block", "size", "part", "totals").groupBy("block")).applyInArrow(
        _traverse(order, total, distinct, prior),
        "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("id", id_col)
