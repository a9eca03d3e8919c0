"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads windows of a text's UTF-8 bytes in both directions and gives
every byte a probability for each language; a document's probabilities are the
means over all its bytes. It is trained here, by backpropagation through time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexirank.llm import words

UNDETERMINED = "und"


@dataclass
class Network:
    """Weights of both directions (first axis): gates' inputs by byte, recurrent weights; then the output layer."""

    languages: list[str]
    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def _states(net: Network, text: np.ndarray, valid: np.ndarray | None = None):
    """The hidden states after each step, and the values that training needs.

    ``text`` is (steps, 2, windows): the windows forwards and backwards.
    Where ``valid`` is 0, the state is reset.
    """
    steps, _, count = text.shape
    size = net.recurrent.shape[1]
    state, kept = np.zeros((2, count, size), np.float32), []
    side = np.arange(2)[:, None]
    for step in range(steps):
        given = net.inputs[side, text[step]]
        carried = state @ net.recurrent
        gates = given[..., :2 * size] + carried[..., :2 * size]
        np.tanh(np.multiply(gates, 0.5, out=gates), out=gates)
        gates *= 0.5
        gates += 0.5
        update, reset = gates[..., :size], gates[..., size:]
        fresh = np.tanh(given[..., 2 * size:] + reset * carried[..., 2 * size:])
        new = fresh + update * (state - fresh)
        if valid is not None:
            new *= valid[step][..., None]
        kept.append((state, update, reset, fresh, carried[..., 2 * size:], new))
        state = new
    return kept


def _both_ways(windows: np.ndarray) -> np.ndarray:
    """(windows, steps) as (steps, 2, windows), forwards and backwards."""
    return np.ascontiguousarray(np.stack([windows.T, windows.T[::-1]], axis=1))


def _probabilities(net: Network, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """(languages, steps, windows) for each byte, and the states of both directions at it."""
    joined = np.stack([np.concatenate([forth[-1][0], back[-1][1]], axis=-1) for forth, back in zip(kept, reversed(kept))])
    scores = np.ascontiguousarray((joined.reshape(-1, joined.shape[-1]) @ net.output + net.bias).T)
    scores = np.exp(scores - scores.max(axis=0))
    scores /= scores.sum(axis=0)
    return scores.reshape(-1, *joined.shape[:2]), joined


def _gradients(net: Network, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """The mean loss' gradients of inputs, recurrent, output and bias."""
    text = _both_ways(windows)
    kept = _states(net, text)
    found, joined = _probabilities(net, kept)
    found = found.transpose(1, 2, 0).copy()
    steps, count, _ = found.shape
    size = net.recurrent.shape[1]
    found[:, np.arange(count), labels] -= 1
    found /= steps * count
    output = np.tensordot(joined, found, ([0, 1], [0, 1]))
    into = found @ net.output.T
    into = np.stack([into[..., :size], into[::-1, :, size:]], axis=1)
    recurrent, given = np.zeros_like(net.recurrent), np.empty((steps, 2, count, 3 * size), np.float32)
    back = np.zeros((2, count, size), np.float32)
    for step in reversed(range(steps)):
        state, update, reset, fresh, carried, _ = kept[step]
        back = back + into[step]
        of_fresh = back * (1 - update) * (1 - fresh * fresh)
        of_update = back * (state - fresh) * update * (1 - update)
        of_reset = of_fresh * carried * reset * (1 - reset)
        given[step] = np.concatenate([of_update, of_reset, of_fresh], axis=-1)
        of_carried = np.concatenate([of_update, of_reset, of_fresh * reset], axis=-1)
        recurrent += state.transpose(0, 2, 1) @ of_carried
        back = back * update + of_carried @ net.recurrent.transpose(0, 2, 1)
    inputs = np.zeros_like(net.inputs)
    for side in (0, 1):
        picked = np.zeros((steps * count, 256), np.float32)
        picked[np.arange(steps * count), text[:, side].reshape(-1)] = 1
        inputs[side] = picked.T @ given[:, side].reshape(-1, 3 * size)
    return [inputs, recurrent, output, found.sum(axis=(0, 1))]


def train(texts: list[bytes], labels: list[str], size: int = 8, steps: int = 300, window: int = 64, batch: int = 192, rate: float = 0.02, seed: int = 1) -> Network:
    """A network trained on random windows of the texts, with Adam and a falling rate."""
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    of = np.array([languages.index(x) for x in labels])
    rows = [np.resize(np.frombuffer(x, np.uint8), max(window, len(x))) for x in texts]
    draw = lambda scale, *shape: (random.standard_normal(shape) * scale).astype(np.float32)
    net = Network(languages, draw(0.3, 2, 256, 3 * size), draw(size ** -0.5, 2, size, 3 * size), draw(0.3, 2 * size, len(languages)), np.zeros(len(languages), np.float32))
    weights = [net.inputs, net.recurrent, net.output, net.bias]
    means, squares = [np.zeros_like(x) for x in weights], [np.zeros_like(x) for x in weights]
    for step in range(1, steps + 1):
        chosen = random.integers(0, len(rows), batch)
        starts = [random.integers(0, len(rows[i]) - window + 1) for i in chosen]
        windows = np.stack([rows[i][start:start + window] for i, start in zip(chosen, starts)])
        for weight, mean, square, slope in zip(weights, means, squares, _gradients(net, windows, of[chosen])):
            slope = np.clip(slope, -1, 1)
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            weight -= rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return net


def classify(net: Network, data: np.ndarray, offsets: np.ndarray, window: int = 128, batch: int = 512) -> np.ndarray:
    """For each text, the mean of its bytes' probabilities by language."""
    sizes = np.diff(offsets)
    pieces = -(-sizes // window)
    owner = np.repeat(np.arange(len(sizes)), pieces)
    start = offsets[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
    length = np.minimum(window, offsets[owner + 1] - start)
    order = np.argsort(-length, kind="stable")
    total = np.zeros((len(sizes), len(net.languages)))
    for chosen in (order[at:at + batch] for at in range(0, len(order), batch)):
        steps = np.arange(length[chosen[0]])
        inside = steps < length[chosen][:, None]
        windows = data[np.where(inside, start[chosen][:, None] + steps, 0)]
        whole = inside.all()
        found, _ = _probabilities(net, _states(net, _both_ways(windows), None if whole else _both_ways(inside)))
        if not whole:
            found *= inside.T
        np.add.at(total, owner[chosen], found.sum(axis=1).T)
    return total / np.maximum(sizes, 1)[:, None]


def training_texts(docs: DataFrame, id_col: str, text_col: str, lang_col: str, per_language: int, characters: int) -> list:
    """About ``per_language`` labelled texts of each language, chosen by a hash of the id, each a run of so many characters."""
    known = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    share = F.create_map(*[F.lit(x) for row in known.groupBy(lang_col).count().toLocalIterator() for x in (row[lang_col], per_language / row["count"])] or [F.lit(""), F.lit(0.0)])
    draw = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) / 1_000_000
    begin = F.lit(1) + F.pmod(F.xxhash64(id_col, F.lit(1)), F.greatest(F.length(text_col) - characters, F.lit(1)))
    return (known.filter(draw < share[F.col(lang_col)])
            .select(F.col(text_col).substr(begin.cast("int"), F.lit(characters)).alias("text"), F.col(lang_col).alias("lang")).orderBy("lang", "text").collect())


def identify_languages(docs: DataFrame, learnable, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       per_language: int = 600, characters: int = 1000) -> DataFrame:
    """One row per document: its id, lang_pred and score, the mean probability of that language.

    The network learns from at most about ``per_language`` documents of each
    language, out of those for which the condition ``learnable`` holds; it reads
    all bytes of every document. ``lang_pred`` is ``und``, with score 0, if the
    text is null or has no letter, or if no document has a language.
    """
    sample = training_texts(docs.filter(learnable), id_col, text_col, lang_col, per_language, characters)
    net = train([row.text.encode() for row in sample], [row.lang for row in sample]) if sample else None

    def run(batches):
        for batch in batches:
            for first, last, data, offsets in words.slices(batch.column(1), 1 << 20):
                readable = batch.column(2).slice(first, last - first).to_numpy(zero_copy_only=False)
                found = classify(net, data, offsets) if net else np.zeros((last - first, 1))
                best = found.argmax(axis=1)
                names = [net.languages[i] if net and fine else UNDETERMINED for i, fine in zip(best, readable)]
                scores = np.where(readable, np.minimum(found.max(axis=1), 1), 0.0)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(names, pa.string()), pa.array(scores)], ["id", "lang_pred", "score"])

    text = F.col(text_col).cast("string")
    read = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("readable"))
    return read.mapInArrow(run, f"`{id_col}` long, lang_pred string, score double")
