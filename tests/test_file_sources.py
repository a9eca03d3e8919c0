"""Indexing a folder of tagged files and a stop-word file."""

import os
import tempfile
import time

from lexirank.operators import search
from lexirank.plans.jobs import index_files
from lexirank.plans.storage import open_index

# Made-up documents in the tagged layout.
FILES = {
    "doc0001": "<DOC>\n<DOCNO>\n1\n</DOCNO>\n<TITLE>\nswept wings\n</TITLE>\n<TEXT>\nflutter of swept wings\n</TEXT>\n</DOC>\n",
    "doc0002": "<DOC>\n<TITLE>\nshock waves\n</TITLE>\n<TEXT>\nthe shock-wave interaction\n</TEXT>\n</DOC>\n",
    "doc 3": "<DOC>\r\n<TEXT>\nwings and flutter\n",
    "empty": "",
}


def _folder():
    root = tempfile.mkdtemp(prefix="corpus-")
    for name, body in FILES.items():
        with open(os.path.join(root, name), "w", newline="") as fh:
            fh.write(body)
    return root


def test_index_of_a_folder_counts_empty_files(spark):
    path = tempfile.mkdtemp(prefix="index-")
    postings = index_files(spark, _folder(), spark.createDataFrame([("the",)], "entry string"), path)
    stored = open_index(spark, path)
    assert stored.n_docs == len(FILES) and stored.path.startswith(path)
    assert {(r.file_name, r.idf) for r in postings.filter("term = 'shock'").collect()} == {("doc0002", 2.0)}
