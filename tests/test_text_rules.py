"""Section, token and stop rules on small hand-made inputs."""

import pytest

from planning import plan_text, shuffle_count
from lexirank.operators.analysis import term_counts
from lexirank.operators.search import search
from lexirank.operators.sections import extract_sections, section_problems
from lexirank.operators.stemming import stem_text_rewrite
from lexirank.operators.stopwords import StopList
from lexirank.operators.tokens import token_occurrences, tokenize
from lexirank.options import DEFAULT, IndexOptions
from lexirank.plans.index import build_index


def _docs(spark, rows):
    return spark.createDataFrame(rows, "file_name string, body string")


def _kept(spark, body):
    rows = extract_sections(_docs(spark, [("f", body)])).orderBy("line_no").collect()
    return [r.line for r in rows]


def test_sections(spark):
    assert _kept(spark, "<TITLE>\nx\n</TITLE>\n<AUTHOR>\ny\n</AUTHOR>\n<TEXT>\nz\n</TEXT>") == ["x", "z"]
    assert _kept(spark, "<TITLE> lost\nx\n</TEXT>\ny") == ["x"]
    assert _kept(spark, "<TITLE>x</TITLE>") == []
    assert _kept(spark, "<TEXT>\n<TITLE>\nx") == ["<TITLE>", "x"]
    assert _kept(spark, "<text>\nx\n</text>") == []
    assert _kept(spark, "\t<TEXT>\r\nkeep\r\n</TEXT>\r\n") == ["keep\r"]
    assert _kept(spark, None) == []


def test_section_line_numbers(spark):
    rows = extract_sections(_docs(spark, [("f", "a\n<TEXT>\nb\nc\n</TEXT>")])).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in rows] == [(3, "b"), (4, "c")]


def test_lines_of_a_text_are_split_once(spark):
    lines = extract_sections(_docs(spark, [("f", "<TEXT>\nb\n</TEXT>")]))
    assert plan_text(lines).count("split(") == 1


def test_section_problems(spark):
    docs = _docs(spark, [("open", "<TEXT>\nx"), ("none", "<TITLE>x</TITLE>"), ("ok", "<TEXT>\nx\n</TEXT>")])
    got = {r.file_name: (r.any_kept, r.final_state) for r in section_problems(docs).collect()}
    assert got["open"] == (1, 1)
    assert got["none"][0] == 0
    assert got["ok"] == (1, -1)


def _tokens(spark, text, mode):
    lines = spark.createDataFrame([("f", text)], "file_name string, line string")
    return sorted(r.token for r in tokenize(lines, "file_name", "line", mode).collect())


def test_tokens_split_and_joined(spark):
    assert _tokens(spark, "boundary-layer", "split") == ["boundary", "layer"]
    assert _tokens(spark, "boundary-layer", "joined") == ["boundarylayer"]
    assert _tokens(spark, "prandtl's", "split") == ["prandtl", "s"]
    assert _tokens(spark, "prandtl's", "joined") == ["prandtls"]
    assert _tokens(spark, "m=6.85", "split") == ["85", "m=6"]
    assert _tokens(spark, "m=6.85", "joined") == ["m=685"]
    assert _tokens(spark, "a+b $5 x_y", "split") == sorted(["a+b", "$5", "x", "y"])
    assert _tokens(spark, "a+b $5 x_y", "joined") == sorted(["a+b", "$5", "xy"])
    assert _tokens(spark, "-- ...", "joined") == []


@pytest.mark.parametrize("mode", ["split", "joined"])
def test_tokens_of_sections_split_a_text_once(spark, mode):
    lines = extract_sections(_docs(spark, [("f", "<TEXT>\nb-c\n</TEXT>")]))
    assert plan_text(token_occurrences(tokenize(lines, "file_name", "line", mode), "file_name")).count("split(") == 1


def test_token_occurrences(spark):
    lines = spark.createDataFrame([("f", "a a b"), ("f", "a")], "file_name string, line string")
    got = {r.token: r.occurrences for r in token_occurrences(tokenize(lines, "file_name"), "file_name").collect()}
    assert got == {"a": 3, "b": 1}


def test_exact_stop_test(spark):
    # A made-up stop file with the same kinds of entries as a real one.
    stops = StopList.from_words(["The", "of", "into ", "were\r", "\tand", ""])
    docs = spark.createDataFrame([("d", "The THE the Of of into were and")], "doc_id string, text string")
    opts = DEFAULT.with_(tagged=False)
    got = {r.term: r.cnt for r in term_counts(docs, stops, "doc_id", "text", opts).collect()}
    assert got == {"the": 2, "of": 1, "into": 1, "were": 1, "and": 1}


def test_trimmed_stop_test(spark):
    stops = StopList.from_words(["The", "of", "into ", "were\r", "\tand", ""], trim=True)
    docs = spark.createDataFrame([("d", "The THE the Of of into were and kept")], "doc_id string, text string")
    opts = DEFAULT.with_(tagged=False, trim_stops=True)
    got = {r.term: r.cnt for r in term_counts(docs, stops, "doc_id", "text", opts).collect()}
    assert got == {"kept": 1}


def test_stem_text_rewrite(spark):
    docs = _docs(spark, [("a", "<TITLE>\nPonies, caresses & 12.5 cats\n</TITLE>"), ("n", None), ("e", "")])
    got = {r.file_name: r.stemmed_body for r in stem_text_rewrite(docs).collect()}
    assert got == {"a": "<titl>\nponi, caress & 12.5 cat\n</titl>", "n": None, "e": ""}


def test_analysis_keeps_partitioning(spark):
    docs = _docs(spark, [(f"a{i}", "<TEXT>\nwings wing flow\n</TEXT>") for i in range(500)]).repartition("file_name")
    small = plan_text(term_counts(docs, StopList.from_words([]))).split("\n\n")[0]
    # Token counts are stored by document and the small dictionary is broadcast.
    assert shuffle_count(small) == 0 and "BroadcastHashJoin" in small, small


def test_a_file_equal_to_its_query_scores_one_at_most(spark):
    texts = [(f"f{i}", " ".join(f"word{(i * j) % 23}" for j in range(1, 9))) for i in range(1, 21)]
    docs = spark.createDataFrame(texts, "file_name string, body string")
    options = IndexOptions(tagged=False, query_tf="exact")
    index = build_index(docs, StopList.from_words([]), options)
    queries = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "query_id long, text string")
    scores = [row.score for row in search(queries, index.stops, index.idf, index.postings, index.lengths, 10, options).collect()]
    assert max(scores) <= 1 and max(scores) > 1 - 1e-9
