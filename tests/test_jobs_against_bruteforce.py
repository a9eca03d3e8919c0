"""The table jobs against the direct statement of the rules in ``bruteforce``."""

from collections import Counter

import pandas as pd
import pytest

import bruteforce as bf
from conftest import data_dir
from lexirank.plans import jobs

SCALES = ["sf0.001", "odd"]


def _read(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module", params=SCALES)
def world(request):
    folder = data_dir(request.param)
    files = bf.current_files(_read(folder, "doc_files"))
    stops = bf.stop_set(_read(folder, "stop_lines")["entry"])
    index = bf.Index({k: v["body"] for k, v in files.items()}, stops)
    return folder, files, stops, index


def test_ingest(spark, world):
    folder, files, _, _ = world
    got = {r.file_name: r for r in jobs.ingest_doc_files(spark, folder).collect()}
    assert set(got) == set(files)
    for name, row in got.items():
        want = files[name]
        assert (row.body, row.collection, row.deliveries, row.versions) == \
            (want["body"], want["collection"], want["deliveries"], want["versions"])


def test_sections(spark, world):
    folder, files, _, _ = world
    got = sorted((r.file_name, r.line_no, r.line) for r in jobs.extract_sections(spark, folder).collect())
    want = sorted((k, no, line) for k, v in files.items() for no, line in bf.section_lines(v["body"]))
    assert got == want


@pytest.mark.parametrize("mode", ["split", "joined"])
def test_tokens(spark, world, mode):
    folder, files, _, _ = world
    job = jobs.tokenize_split if mode == "split" else jobs.tokenize_joined
    got = {(r.file_name, r.token): r.occurrences for r in job(spark, folder).collect()}
    want = Counter()
    for k, v in files.items():
        for _, line in bf.section_lines(v["body"]):
            for t in bf.tokens(line, mode):
                want[(k, t)] += 1
    assert got == dict(want)


def test_weighted_index(spark, world):
    folder, _, _, index = world
    got = {(r.file_name, r.term): r for r in jobs.build_weighted_index(spark, folder).collect()}
    want = {(d, t): (c, tf, idf, w) for d, t, c, tf, idf, w in index.postings()}
    assert set(got) == set(want)
    for key, (c, tf, idf, w) in want.items():
        row = got[key]
        assert row.cnt == c
        assert row.tf == pytest.approx(tf, rel=1e-12)
        assert row.idf == pytest.approx(idf, rel=1e-12, abs=1e-12)
        assert row.weight == pytest.approx(w, rel=1e-12, abs=1e-12)


def test_lengths(spark, world):
    folder, _, _, index = world
    got = {r.file_name: r.length for r in jobs.doc_lengths(spark, folder).collect()}
    assert got.keys() == index.lengths.keys()
    for k, v in index.lengths.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12)


def test_count_index(spark, world):
    folder, files, stops, _ = world
    joined = bf.Index({k: v["body"] for k, v in files.items()}, stops, mode="joined")
    got = {r.term: [(p.file_name, p.cnt) for p in r.postings] for r in jobs.build_count_index(spark, folder).collect()}
    want = {}
    for d in sorted(joined.counts):
        for t, c in joined.counts[d].items():
            want.setdefault(t, []).append((d, c))
    assert got == want


def _requests(folder):
    q = _read(folder, "search_requests").drop_duplicates("query_id")
    return dict(zip(q["query_id"], q["text"]))


@pytest.mark.parametrize("variant", ["truncate", "exact", "keep_stops"])
def test_search_log(spark, world, variant):
    folder, _, stops, index = world
    job = {"truncate": jobs.answer_search_log, "exact": jobs.answer_search_log_exact_tf,
           "keep_stops": jobs.search_keeping_query_stopwords}[variant]
    got = sorted((r.query_id, r.rank, r.file_name, round(r.score, 9)) for r in job(spark, folder).collect())
    want = []
    for qid, text in _requests(folder).items():
        qc = bf.query_counts(text, None if variant == "keep_stops" else stops)
        for rank, doc, score in bf.top_k(bf.scores(index, qc, exact_tf=variant == "exact")):
            want.append((qid, rank, doc, round(score, 9)))
    assert got == sorted(want)


def test_cosine_scores(spark, world):
    folder, _, stops, index = world
    got = {(r.query_id, r.file_name): r.score for r in jobs.cosine_scores(spark, folder).collect()}
    want = {}
    for qid, text in _requests(folder).items():
        for doc, s in bf.scores(index, bf.query_counts(text, stops)).items():
            want[(qid, doc)] = s
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12)


def test_corpus_summary(spark, world):
    folder, files, _, index = world
    row = jobs.corpus_summary(spark, folder).first()
    assert row.deliveries == len(_read(folder, "doc_files"))
    assert row.n_files == len(files) == index.n
    assert row.n_terms == len(index.df)
    assert row.n_postings == sum(len(c) for c in index.counts.values())
    assert row.termless_files == len(files) - len(index.counts)


def test_search_as_of_asked_time(spark, world):
    folder, _, stops, _ = world
    deliveries = _read(folder, "doc_files")
    requests = _read(folder, "search_requests").drop_duplicates("query_id")
    want = []
    for qid, asked, text in zip(requests["query_id"], requests["asked_at"], requests["text"]):
        landed = deliveries[deliveries["landed_at"] <= asked]
        if landed.empty:
            continue
        files = bf.current_files(landed)
        index = bf.Index({k: v["body"] for k, v in files.items()}, stops)
        want += [(qid, r, d, round(s, 9)) for r, d, s in bf.top_k(bf.scores(index, bf.query_counts(text, stops)))]
    got = jobs.search_as_of_asked_time(spark, folder).collect()
    assert sorted((r.query_id, r.rank, r.file_name, round(r.score, 9)) for r in got) == sorted(want)


def test_hit_excerpts(spark, world):
    folder, files, stops, index = world
    requests = _read(folder, "search_requests").drop_duplicates("query_id")
    held = {}
    want = []
    for qid, text in zip(requests["query_id"], requests["text"]):
        asked = bf.query_counts(text, stops)
        for rank, name, score in bf.top_k(bf.scores(index, asked)):
            if name not in held:
                held[name] = [(no, line, set(bf.analyze([line], stops))) for no, line in bf.section_lines(files[name]["body"])]
            no, line, terms = max(held[name], key=lambda x: (len(x[2] & set(asked)), -x[0]))
            want.append((qid, rank, name, round(score, 9), len(terms & set(asked)), no, line))
    got = jobs.show_hit_excerpts(spark, folder).collect()
    assert sorted((r.query_id, r.rank, r.file_name, round(r.score, 9), r.matched, r.line_no, r.line) for r in got) == sorted(want)


def test_refined_searches(spark, world):
    folder, _, stops, index = world
    texts = _read(folder, "search_requests").drop_duplicates("query_id").set_index("query_id")["text"]
    verdicts = _read(folder, "relevance_judgments").dropna(subset=["relevant"])
    vectors = {d: {t: w / index.lengths[d] for t, w in ws.items()} for d, ws in index.weights.items() if index.lengths[d] > 0}
    want = []
    for qid, judged in verdicts.groupby("query_id"):
        liked = [d for d in set(judged[judged["relevant"].astype(bool)]["file_name"]) if d in vectors]
        if not liked:
            continue
        counts = bf.query_counts(texts.get(qid), stops)
        own = {t: c // max(counts.values()) * index.idf[t] for t, c in counts.items() if t in index.idf}
        norm = sum(x * x for x in own.values()) ** 0.5
        refined = Counter({t: x / norm for t, x in own.items()} if norm else {})
        for d in liked:
            for t, x in vectors[d].items():
                refined[t] += 0.75 * x / len(liked)
        norm = sum(x * x for x in refined.values()) ** 0.5
        scores = {d: sum(x * refined[t] for t, x in v.items() if t in refined) / norm for d, v in vectors.items() if d not in set(judged["file_name"])}
        want += [(qid, r, d, round(s, 7)) for r, d, s in bf.top_k({d: s for d, s in scores.items() if round(s, 9) > 0})]
    got = jobs.refine_judged_searches(spark, folder).collect()
    assert sorted((r.query_id, r.rank, r.file_name, round(r.score, 7)) for r in got) == sorted(want)


def test_stem_text_rewrite(spark, world):
    import regex
    folder, files, _, _ = world
    letters = regex.compile(r"\p{L}+")
    want = {k: None if v["body"] is None else letters.sub(lambda m: bf.stem_word(m.group(0).lower()), v["body"])
            for k, v in files.items()}
    got = {r.file_name: r.stemmed_body for r in jobs.stem_text_rewrite(spark, folder).collect()}
    assert got == want
