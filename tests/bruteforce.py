"""A direct, single-process statement of the index and search rules.

Tests compare the Spark jobs with these loops over small tables. The code
follows the written rules line by line and shares nothing with the library
except the per-word stemmer, which has its own tests.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pandas as pd
import regex

from lexirank.functions.porter import stem_word

__all__ = ["stem_word"]

DELIMS = " \t\n\r\f"
PUNCT = regex.compile(r"\p{P}")
TOKEN = regex.compile(r"[^ \t\n\r\f]+")


def current_files(deliveries: pd.DataFrame) -> dict[str, dict]:
    out: dict[str, dict] = {}
    groups = defaultdict(list)
    for row in deliveries.to_dict("records"):
        groups[row["file_name"]].append(row)
    for name, rows in groups.items():
        best = max(rows, key=lambda r: r["written_at"])
        out[name] = dict(best, deliveries=len(rows), versions=len({r["written_at"] for r in rows}))
    return out


def first_token(line: str) -> str:
    parts = TOKEN.findall(line)
    return parts[0] if parts else ""


def section_lines(body) -> list[tuple[int, str]]:
    inside = False
    kept = []
    for no, line in enumerate(("" if body is None else body).split("\n"), start=1):
        head = first_token(line)
        if inside:
            if head in ("</TITLE>", "</TEXT>"):
                inside = False
            else:
                kept.append((no, line))
        elif head in ("<TITLE>", "<TEXT>"):
            inside = True
    return kept


def tokens(text: str, mode: str = "split") -> list[str]:
    text = PUNCT.sub(" " if mode == "split" else "", text)
    return TOKEN.findall(text)


def analyze(text_lines: list[str], stops: set[str] | None, mode: str = "split",
            trim: bool = False) -> list[str]:
    terms = []
    for line in text_lines:
        for tok in tokens(line, mode):
            key = tok.lower() if trim else tok
            if stops is not None and key in stops:
                continue
            terms.append(stem_word(tok.lower()))
    return terms


def stop_set(entries, trim: bool = False) -> set[str]:
    if not trim:
        return set(entries)
    return {e.strip(" \t\r").lower() for e in entries if e.strip(" \t\r")}


class Index:
    def __init__(self, docs: dict, stops: set[str] | None, tagged: bool = True, mode: str = "split",
                 trim: bool = False, base: float = 2.0, exact_idf: bool = False):
        self.n = len(docs)
        self.counts: dict = {}
        for doc_id, text in docs.items():
            lines = [l for _, l in section_lines(text)] if tagged else ["" if text is None else text]
            c = Counter(analyze(lines, stops, mode, trim))
            if c:
                self.counts[doc_id] = c
        self.df = Counter()
        for c in self.counts.values():
            self.df.update(c.keys())
        if exact_idf:
            self.idf = {t: math.log(self.n / d) / math.log(base) for t, d in self.df.items()}
        else:
            self.idf = {t: math.log(self.n // d) / math.log(base) for t, d in self.df.items()}
        self.weights = {}
        for doc_id, c in self.counts.items():
            top = max(c.values())
            self.weights[doc_id] = {t: (v / top) * self.idf[t] for t, v in c.items()}
        self.lengths = {d: math.sqrt(sum(w * w for w in ws.values())) for d, ws in self.weights.items()}

    def postings(self):
        rows = []
        for d, c in self.counts.items():
            top = max(c.values())
            for t, v in c.items():
                rows.append((d, t, v, v / top, self.idf[t], self.weights[d][t]))
        return rows


def query_counts(text, stops: set[str] | None) -> Counter:
    toks = tokens("" if text is None else text)
    return Counter(stem_word(t.lower()) for t in toks if stops is None or t not in stops)


def scores(index: Index, qc: Counter, exact_tf: bool = False) -> dict:
    if not qc:
        return {}
    maxq = max(qc.values())
    qw = {}
    for t, c in qc.items():
        if t in index.idf:
            tf = c / maxq if exact_tf else c // maxq
            qw[t] = tf * index.idf[t]
    qnorm = math.sqrt(sum(v * v for v in qw.values()))
    out = {}
    for d, ws in index.weights.items():
        shared = [t for t in qw if t in ws]
        if not shared:
            continue
        dot = sum(qw[t] * ws[t] for t in shared)
        denom = qnorm * index.lengths[d]
        out[d] = dot / denom if denom > 0 else 0.0
    return out


def top_k(score_map: dict, k: int = 10) -> list[tuple[int, object, float]]:
    ranked = sorted(score_map.items(), key=lambda kv: (-round(kv[1], 9), kv[0]))
    return [(i + 1, d, s) for i, (d, s) in enumerate(ranked[:k])]
