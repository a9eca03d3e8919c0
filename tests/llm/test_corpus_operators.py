"""Each operation against a direct statement of its rules, on small made-up texts with odd rows."""

import gzip
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexirank.llm.decontamination import find_benchmark_items
from lexirank.llm.exact_dedup import directory, exact_duplicates
from lexirank.llm.language import identify_languages
from lexirank.llm.line_dedup import remove_repeated_passages
from lexirank.llm.near_dedup import dart_signatures, near_duplicates
from lexirank.llm.packing import best_fill, pack
from lexirank.llm.scoring import score_texts
from lexirank.llm.secret_scan import candidates, find_secrets
from lexirank.llm.sharding import shard_by_bytes
from lexirank.llm.warc import read_archives, write_archives
from lexirank.llm.words import mix

COLUMNS = "doc_id long, text string, lang string, source string, id string, size int, row int"


@pytest.fixture(scope="module")
def tokenizer_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(6)) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    long = prose(1, 200)
    return {0: long, 1: long.replace(" ", "\t\n", 3), 2: long + " one more", 3: None, 4: "", 5: "  ", 6: " ", 7: "!!!", 8: "Ünicode 🙂 text",
            9: prose(2, 30), 10: prose(2, 30), 11: prose(3, 20000), 12: "word", 13: "WORD"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, text, None, None, "x", 1, 2) for i, text in texts.items()], COLUMNS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


def test_exact_duplicates(docs, none, texts):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for i, text in texts.items()}
    for row in exact_duplicates(docs, capacity=2).collect():
        group = [i for i, text in plain.items() if text == plain[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (min(group), len(group), row.doc_id == min(group))
        assert row.text_sha256 == hashlib.sha256(plain[row.doc_id].encode()).hexdigest()
    assert exact_duplicates(none).count() == 0


def test_directory_splits_only_full_buckets():
    assert directory({0: 5, 1: 5, 7: 1}, 5, 3) == [(0, 1), (1, 1), (2, 2), (4, 4)]
    assert directory({3: 99}, 5, 3)[-1] == (4, 4)


def test_near_duplicates(docs, none):
    found = {row.doc_id: row for row in near_duplicates(docs).collect()}
    assert {i: found[i].class_id for i in found} == {i: {1: 0, 2: 0, 10: 9, 13: 12}.get(i, i) for i in found}
    assert found[0].class_size == 3 and len(found) == docs.count()
    assert near_duplicates(none).count() == 0


def test_signatures_estimate_weighted_similarity():
    elements = mix(np.arange(1, 61, dtype=np.uint64))
    one, other = np.full(60, 2.5), np.where(np.arange(60) < 30, 2.5, 1.0)
    ranks = dart_signatures(np.tile(elements, 2), np.concatenate([one, other]), np.array([0, 60, 120]), 2048)
    assert (ranks[0] == ranks[1]).mean() == pytest.approx(np.minimum(one, other).sum() / np.maximum(one, other).sum(), abs=0.05)


def test_packing_is_an_exact_round_trip(docs, none, texts, tokenizer_path):
    from tokenizers import Tokenizer
    encoder = Tokenizer.from_file(tokenizer_path)
    pieces = pack(docs, tokenizer_path, capacity=256, keep_ids=True).collect()
    for i, text in texts.items():
        own = sorted((x for x in pieces if x.doc_id == i), key=lambda x: x.start)
        ids = np.concatenate([np.frombuffer(x.ids, "<u4") for x in own]).tolist()
        assert ids == encoder.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(zlib.crc32(x.ids) == x.ids_crc32 and len(x.ids) == 4 * x.length and x.doc_tokens == len(ids) for x in own)
    used = {}
    for x in sorted(pieces, key=lambda x: (x.sequence_id, x.offset)):
        assert x.offset == used.get(x.sequence_id, 0)
        used[x.sequence_id] = x.offset + x.length
    assert max(used.values()) <= 256 and sum(256 - x for x in used.values()) < 256 + 16 * len(used)
    assert pack(none, tokenizer_path).count() == 0


def test_packing_tells_added_tokens_from_other_spellings(spark, tokenizer_path):
    from tokenizers import Tokenizer
    texts = ["<|endoftext|> River river <|ENDOFTEXT|> a<|EndOfText|>b a<|endoftext|>b < <", "<|ENDOFTEXT|> <|endoftext|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {x.doc_id: np.frombuffer(x.ids, "<u4").tolist() for x in pack(docs, tokenizer_path, capacity=4096, slack=4096, keep_ids=True).collect()}
    encoder = Tokenizer.from_file(tokenizer_path)
    assert found == {i: encoder.encode(text, add_special_tokens=False).ids + [2] for i, text in enumerate(texts)}


def test_best_fill_finds_the_fullest_sum():
    assert best_fill({9: 1, 7: 3, 5: 2}, 17) == {7: 1, 5: 2}
    assert best_fill({9: 1}, 5) == {}


def test_shards(docs, none, texts):
    rows = shard_by_bytes(docs, 4).select("row.doc_id", "row.size", F.col("size").alias("bytes"), "text_crc32", "shard", "slot").collect()
    assert len(rows) == len(texts) and {row.size for row in rows} == {1}
    for row in rows:
        data = (texts[row.doc_id] or "").encode()
        assert (row.bytes, row.text_crc32) == (len(data) + 1, zlib.crc32(data))
    for shard in range(4):
        own = sorted(row.slot for row in rows if row.shard == shard)
        assert own == list(range(len(own)))
    assert shard_by_bytes(none, 4).count() == 0


def _model(learned, order, prior):
    """The probability of a word after the words before it, straight from counts of all runs."""
    runs = Counter(tuple(text[max(at - size + 1, 0):at + 1]) for text in learned for size in range(1, order + 1) for at in range(len(text)) if at - size + 1 >= 0)
    words = Counter(x for text in learned for x in text[1:])

    def chance(before, word):
        if not before:
            return (words[word] + 0.5) / (words.total() + 0.5 * (len(words) + 1))
        after = sum(runs[(*before, x)] for x in words)
        return (runs[(*before, word)] + prior * chance(before[1:], word)) / (after + prior)

    return words, chance


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores(docs, none, texts, order):
    held = F.col("doc_id") % 3 == 1
    tokens = {i: ["\n", *re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x.group().lower(), text or "")), "\n"] for i, text in texts.items()}
    words, chance = _model([x for i, x in tokens.items() if i % 3 != 1], order, 2.0)
    for row in score_texts(docs, held, order=order, prior=2.0, block_bytes=300).collect():
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own) - 1, sum(x in words for x in own[1:]), words.total())
        assert row.base_score == pytest.approx(sum(math.log10(chance([], x)) for x in own[1:]))
        if len(own) < 300:
            want = sum(math.log10(chance(own[max(at - order + 1, 0):at], own[at])) for at in range(1, len(own)))
            assert row.score == pytest.approx(want)
    assert score_texts(none, held, order=order).count() == 0


def test_scores_without_learned_texts(docs):
    assert all(row.score == row.base_score == 0 and row.n_known == 0 for row in score_texts(docs, F.lit(True)).collect())


def test_repeated_passages(spark, none):
    passage = "\n".join(prose(i, 8) for i in range(40, 60))
    rows = [(i, f"{prose(100 + i, 9)}\n{passage}\n{prose(200 + i, 9)}") for i in range(3)] + [(3, None), (4, prose(9, 50)), (5, "")]
    found = {row.doc_id: row for row in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0].text == rows[0][1] and found[3].text == "" and found[4].text == rows[4][1]
    for i in (1, 2):
        assert found[i].removed_lines == 20 and found[i].lines == 22
        assert found[i].text == f"{prose(100 + i, 9)}\n{prose(200 + i, 9)}"
    assert remove_repeated_passages(none).count() == 0


def test_short_passages_are_found_between_any_lines(spark):
    two, one, few = f"{prose(1, 26)}\n{prose(2, 25)}", prose(3, 51), f"{prose(4, 25)}\n{prose(5, 25)}"
    rows = [(10 * i + j, f"{prose(50 + i, 5 + i)}\n{text}\n{prose(1000 + 10 * i + j, 60)}") for j, text in enumerate((two, one, few)) for i in range(6)]
    found = {row.doc_id: row for row in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for number, text in rows:
        passage = (two, one, few)[number % 10]
        goes = number >= 10 and passage != few
        assert (passage in found[number].text) != goes
        assert found[number].removed_lines == (passage.count("\n") + 1 if goes else 0)
        assert prose(1000 + number, 60) in found[number].text


def test_passages_of_uneven_lines_go_as_a_whole(spark):
    sizes = [(60, 10), (10, 60), (5, 60, 10), (40, 5, 40, 3), (3, 49, 1, 1, 70, 2, 2)]
    passages = ["\n".join(prose(100 * i + j, size) for j, size in enumerate(lines)) for i, lines in enumerate(sizes)]
    rows = [(10 * copy + i, f"{prose(2000 + 10 * copy + i, 60)}\n{text}\n{prose(3000 + 10 * copy + i, 7)}") for copy in range(2) for i, text in enumerate(passages)]
    found = {row.doc_id: row for row in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, lines in enumerate(sizes):
        assert found[i].text == rows[i][1]
        assert found[10 + i].removed_lines == len(lines)
        assert found[10 + i].text == f"{prose(2010 + i, 60)}\n{prose(3010 + i, 7)}"


def test_archives(spark):
    page = "<p>" + "long enough " * 20
    rows = [(1, "http://b.example.com/x?y=1", page), (2, "https://a.example.com/", page), (3, None, None), (4, "no address", "short"), (5, "http://b.example.com/x?y=1", "short")]
    pages = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), block_records=2)
    found = {row.page_id: row for row in read_archives(pages).collect()}
    for number, _, html in rows:
        data, row = (html or "").encode(), found[number]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 1) if number == 2 else ("response", None))
    assert {row.page_id for row in read_archives(pages, ["com,example,b)/x?y=1"]).collect()} == {1, 5}
    assert read_archives(pages).rdd.getNumPartitions() == 1 < read_archives(pages, task_bytes=200).rdd.getNumPartitions()
    archive = pages.first().archive
    dates = re.findall(r"WARC-Date: (\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ)\r\n", gzip.open(archive, "rt", errors="replace", newline="").read())
    assert len(dates) == pages.filter(F.col("archive") == archive).agg(F.sum("records")).first()[0] and len(set(dates)) == 1
    assert read_archives(write_archives(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0


def test_benchmark_items(spark, docs, none):
    items = [(i, prose(500 + i, 40)) for i in range(5)] + [(7, None), (8, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    changed = items[2][1].split()
    changed[5:9] = ["other"] * 4
    leaks = spark.createDataFrame([(100, f"{prose(7, 90)} {items[1][1].upper()} {prose(8, 50)}"), (101, " ".join(changed)), (102, prose(6, 300)), (103, None)], "doc_id long, text string")
    assert {(row.doc_id, row.item_id) for row in find_benchmark_items(leaks, benchmark).collect()} == {(100, 1), (101, 2)}
    assert find_benchmark_items(none, benchmark).count() == 0 and find_benchmark_items(leaks, benchmark.filter("item_id > 6")).count() == 0


def test_benchmark_items_copied_into_many_documents(spark):
    items = [(i, prose(500 + i, 26)) for i in range(5)]
    rows = [(i, f"{prose(700 + i, 61 + i)} {items[1][1]} {prose(800 + i, 50)}" if i % 3 == 0 else prose(700 + i, 140)) for i in range(60)]
    found = find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(row.doc_id, row.item_id) for row in found.collect()} == {(i, 1) for i in range(0, 60, 3)}


def test_benchmark_cosines_do_not_depend_on_partitions(spark):
    items = [(i, prose(500 + i, 40)) for i in range(5)]
    rows = [(i, f"{prose(700 + i, 31)} {' '.join(items[i % 5][1].split()[:36])} {' '.join([items[0][1].split()[3]] * i * 9)}") for i in range(12)]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    one, many = ({(row.doc_id, row.item_id): row.cosine for row in find_benchmark_items(docs.repartition(parts, "doc_id"), benchmark).collect()} for parts in (1, 12))
    assert len(one) >= 12 and one == pytest.approx(many, abs=1e-4)


def test_benchmark_items_of_common_words(spark):
    draw = random.Random(8)
    common = prose(3, 40).split()
    write = lambda count: " ".join(draw.choice(common) for _ in range(count))
    item = write(30)
    rows = [(i, f"{write(80)} {item} {write(40)}" if i == 7 else write(150)) for i in range(30)]
    found = find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [(row.doc_id, row.item_id) for row in found.collect()] == [(7, 1)]


def test_languages(spark, none):
    draw = random.Random(4)
    write = lambda letters: " ".join("".join(draw.choice(letters) for _ in range(5)) for _ in range(40))
    rows = [(i, write("abcde" if i % 2 else "vwxyz"), "one" if i % 2 else "two") for i in range(200)] + [(900, None, "one"), (901, "123 !?", None), (902, "", None)]
    found = {row.doc_id: row for row in identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") % 3 != 1).collect()}
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (900, 901, 902))
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows[:200] if i % 3 == 1]) > 0.95
    assert identify_languages(none, F.lit(True)).count() == 0


def test_named_values_are_candidates_of_any_form():
    """The credentials are made up for this test."""
    text = """password=aB!$&x, then 'api_key': 'only letters' and pwd: "q" commit 0123456789abcdef0123 author: Mary Authorization: Bearer abcdefghijklmnop1234=="""
    found = candidates(text)
    assert [value for _, value in found] == ["aB!$&x", "only letters", "q", "0123456789abcdef0123", "abcdefghijklmnop1234=="]
    assert all(text[start:start + len(value)] == value for start, value in found)


def test_secrets(spark, none):
    """The credentials are made up for this test."""
    sha = lambda x: hashlib.sha1(str(x).encode()).hexdigest()
    labelled = spark.createDataFrame([(sha(i), name, '"', "a.py", real) for i in range(60) for name, real in (('token = "', True), ('commit = "', False))],
                                     "value string, before string, after string, path string, is_secret boolean")
    docs = spark.createDataFrame([(1, f'x token = "{sha("a")}" y', "s"), (2, f'commit = "{sha("b")}"', None), (3, None, "s")], "doc_id long, text string, source string")
    assert {(row.doc_id, row.is_secret) for row in find_secrets(docs, labelled).collect()} == {(1, True), (2, False)}
    assert find_secrets(none, labelled).count() == 0
