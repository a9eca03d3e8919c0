"""Searches that skip posting blocks find the same hits from fewer postings."""

import random

import pytest

from conftest import data_dir
from lexirank.operators import search
from lexirank.operators.stopwords import StopList
from lexirank.options import DEFAULT
from lexirank.plans import jobs
from lexirank.plans.index import build_index


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def index(spark):
    draw = random.Random(2)
    words = [f"w{i}x" for i in range(300)]
    texts = [" ".join(draw.choices(words, [1 / (i + 1) for i in range(300)], k=draw.choice((3, 10, 40, 300)))) for _ in range(1500)]
    docs = spark.createDataFrame([(f"d{i:04}", text) for i, text in enumerate(texts)], "file_name string, body string")
    return build_index(docs, StopList.from_words([]), DEFAULT.with_(tagged=False))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_search_log(spark, scale):
    assert _rows(jobs.search_log_by_blocks(spark, data_dir(scale))) == _rows(jobs.answer_search_log(spark, data_dir(scale)))
