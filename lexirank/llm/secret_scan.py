"""Finds credentials in texts; a random forest removes false positives.

Long runs of letters, digits and a few signs that hold a digit are candidates,
and so is whatever a name such as password or token is set to.
The forest, trained here from labelled findings, judges them by their length,
character transitions, dictionary words, path and neighbouring words.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CANDIDATE = re.compile(r"[A-Za-z0-9+/=_@.\-]{16,}")
NEAR = 40
NAMES = re.compile(r"token|secret|passw|api.?key|pwd|auth(?!ors?\b)|credential|private", re.I)
#: A name, what follows it up to the value, and the value: in quotes, or up to white space.
NAMED = re.compile(rf"""(?:{NAMES.pattern})[\w\-]{{0,64}}["']?[ \t]*(?:=>|:=|=|:)[ \t]*(?:(?:bearer|basic)[ \t]+)?(?:"((?:\\.|[^"\\\n])+)"|'((?:\\.|[^'\\\n])+)'|([^\s"']\S*))""", re.I)
HARMLESS = re.compile(r"sha|md5|hash|digest|checksum|commit|uuid|mail|version|build", re.I)
HARMLESS_PATH = re.compile(r"test|example|sample|mock|fixture", re.I)


def candidates(text: str) -> list[tuple[int, str]]:
    """Start and value of each candidate.

    Named values are taken whole, but for a comma, semicolon or quote that ends
    an unquoted one. Signs at the ends of other runs don't belong to them.
    """
    found, taken = [], 0
    for match in NAMED.finditer(text):
        value = match[match.lastindex].rstrip(",;\"'") if match.lastindex == 3 else match[match.lastindex]
        if value:
            found.append((match.start(match.lastindex), value))
    named = found.copy()
    for match in CANDIDATE.finditer(text):
        value = match.group().strip("=.-@")
        start = match.start() + match.group().index(value)
        while taken < len(named) and named[taken][0] + len(named[taken][1]) <= start:
            taken += 1
        inside = taken < len(named) and named[taken][0] < start + len(value)
        if len(value) >= 16 and any(map(str.isdigit, value)) and not inside:
            found.append((start, value))
    return sorted(found)


class Language:
    """Letter pairs and words of the text around labelled findings."""

    def __init__(self, contexts: list[str]):
        runs = [run for text in contexts for run in re.findall(r"[a-z]+", text.lower())]
        self.words = {run for run in runs if len(run) > 2}
        self.pairs = Counter(pair for run in runs for pair in zip(run, run[1:]))
        self.total = sum(self.pairs.values()) + 26 * 26

    def features(self, value: str, before: str, after: str, path: str) -> list[float]:
        kinds = ["0" if x.isdigit() else "a" if x.isalpha() else "-" for x in value]
        runs = re.findall(r"[a-z]+", value.lower())
        pairs = [math.log((self.pairs[pair] + 1) / self.total) for run in runs for pair in zip(run, run[1:])]
        shares = [count / len(value) for count in Counter(value).values()]
        return [len(value), sum(map(str.isupper, value)) / len(value), kinds.count("0") / len(kinds), kinds.count("-") / len(kinds), sum(a != b for a, b in zip(kinds, kinds[1:])) / len(kinds),
                sum(pairs) / len(pairs) if pairs else 0.0, -sum(x * math.log2(x) for x in shares), sum(len(run) for run in runs if run in self.words) / len(value),
                bool(NAMES.search(before)), bool(HARMLESS.search(before)), before.rstrip().endswith(("=", ":", '"', "'")), after[:1] in ('"', "'"), bool(HARMLESS_PATH.search(path))]


def _tree(rows: np.ndarray, truth: np.ndarray, random: np.random.Generator, depth: int):
    """(feature, limit, lower, higher), or the share of true rows in a leaf."""
    share = float(truth.mean())
    if depth == 0 or len(truth) < 4 or share in (0, 1):
        return share
    best = (share * (1 - share), None)
    for feature in random.choice(rows.shape[1], 4, replace=False):
        values = np.unique(rows[:, feature])
        for limit in np.unique(np.quantile(values, np.linspace(0, 1, 12)[1:-1])) if len(values) > 2 else values[:-1]:
            low = rows[:, feature] <= limit
            if low.all() or not low.any():
                continue
            impurity = sum(part.mean() * (1 - part.mean()) * len(part) for part in (truth[low], truth[~low])) / len(truth)
            best = min(best, (impurity, (int(feature), float(limit))), key=lambda x: x[0])
    if best[1] is None:
        return share
    low = rows[:, best[1][0]] <= best[1][1]
    return *best[1], _tree(rows[low], truth[low], random, depth - 1), _tree(rows[~low], truth[~low], random, depth - 1)


def train_forest(rows: np.ndarray, truth: np.ndarray, trees: int = 30, depth: int = 8, seed: int = 1) -> list:
    """Trees on rows drawn with replacement, each split choosing among four random features."""
    random = np.random.default_rng(seed)
    draws = [random.integers(0, len(rows), len(rows)) for _ in range(trees)]
    return [_tree(rows[draw], truth[draw], random, depth) for draw in draws]


def probability(forest: list, row: list[float]) -> float:
    total = 0.0
    for node in forest:
        while isinstance(node, tuple):
            node = node[2] if row[node[0]] <= node[1] else node[3]
        total += node
    return total / len(forest)


def find_secrets(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source", most_labelled: int = 4000) -> DataFrame:
    """One row per candidate: id, start, length, value_sha256, probability and is_secret.

    ``labelled`` has value, before, after, path and is_secret; the forest learns
    from at most ``most_labelled`` of them, chosen by a hash. The value itself
    isn't returned. Null texts have no candidates; a null path counts as empty.
    """
    known = labelled.filter("value is not null and is_secret is not null").orderBy(F.xxhash64("value", "before"), "value").limit(most_labelled).collect()
    if not known:
        raise ValueError("find_secrets needs labelled findings")
    language = Language([text or "" for row in known for text in (row.before, row.after)])
    forest = train_forest(np.array([language.features(row.value, row.before or "", row.after or "", row.path or "") for row in known], float), np.array([row.is_secret for row in known]))

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                for id_, text, path in zip(*(x.to_pylist() for x in batch.slice(at, 500).columns)):
                    for start, value in candidates(text or ""):
                        end = start + len(value)
                        chance = probability(forest, language.features(value, text[max(0, start - NEAR):start], text[end:end + NEAR], path or ""))
                        rows.append((id_, start, len(value), hashlib.sha256(value.encode()).hexdigest(), chance, chance >= 0.5))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.bool_())
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in rows], kind) for i, kind in enumerate(kinds)], ["a", "b", "c", "d", "e", "f"])

    read = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"), F.col(path_col).cast("string"))
    return read.mapInArrow(run, f"`{id_col}` long, start long, length long, value_sha256 string, probability double, is_secret boolean")
