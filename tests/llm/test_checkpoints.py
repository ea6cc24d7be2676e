"""Operators that write checkpoints work in a local session that names no folder for them."""

import os
import subprocess
import sys

import pytest

SETUP = """
import sys
from ledgerline.session import build_session
from ledgerline.llm.token_files import write_token_files
from ledgerline.llm.toxicity import learn_lexicon
from ledgerline.llm.warc import write_archives
spark = build_session("local[2]", shuffle_partitions=2)
assert not spark.sparkContext.getCheckpointDir()
docs = spark.createDataFrame([(1, "some words", 1), (2, "other words", 0)], "doc_id long, text string, toxic int")
pages = docs.selectExpr("doc_id page_id", "text url", "text html")
"""


@pytest.mark.parametrize("call", [
    "learn_lexicon(docs, docs)",
    "assert write_archives(pages, sys.argv[1]).count()",
    "assert write_token_files(docs, sys.argv[2] + '/byte_bpe_50k.json', sys.argv[1]).count()",
])
def test_a_checkpoint_folder_is_made_where_none_is_set(call, tmp_path):
    (tmp_path / "conf").mkdir()
    (tmp_path / "out").mkdir()
    # Settings of the machine and of the running session would name a folder.
    env = {k: v for k, v in os.environ.items() if not k.startswith(("PYSPARK_GATEWAY", "SPARK_"))}
    env |= {"SPARK_CONF_DIR": str(tmp_path / "conf"), "PYTHONPATH": os.pathsep.join(p for p in sys.path if p)}
    done = subprocess.run([sys.executable, "-c", SETUP + call, str(tmp_path / "out"), os.environ["TOKENIZER_DIR"]],
                          env=env, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr[-2000:]
