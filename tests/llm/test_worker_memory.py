"""What a Python worker still holds after its tasks; workers live on, so all later steps have to do with the rest."""

import os
import subprocess
import sys

WORK = """
import os, random, re
import numpy, pandas
import pyarrow as pa
from tripflow.llm import hashing, quality_model, tokenizing

def held():
    with open("/proc/self/status") as f:
        return int(re.search(r"RssAnon:\\s+(\\d+)", f.read())[1]) // 1024

rng = random.Random(4)

def batches():  # made-up words, most of which stand in one text only
    for _ in range(2):
        texts = [" ".join("%x" % rng.getrandbits(40) for _ in range(200)) for _ in range(2500)]
        yield pa.RecordBatch.from_pydict({"text": texts})

before = held()
encoder = tokenizing.text_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
for batch in hashing.slices(batches()):
    quality_model.text_statistics(batch.column("text"))
    encoder.encode(batch.column("text"))
print(held() - before)
"""


def test_workers_hold_little_after_a_task():
    ran = subprocess.run([sys.executable, "-c", WORK], env=os.environ, capture_output=True, text=True, check=True)
    assert int(ran.stdout) < 140


GROUPING = """
import random, re
import numpy, pandas
import pyarrow as pa
from tripflow.llm import near_duplicates

def held():
    with open("/proc/self/status") as f:
        return int(re.search(r"RssAnon:\\s+(\\d+)", f.read())[1]) // 1024

rng = random.Random(4)

def batches():  # made-up words
    for k in range(2):
        texts = [" ".join("%x" % rng.getrandbits(20) for _ in range(400)) for _ in range(5000)]
        yield pa.RecordBatch.from_pydict({"doc_id": list(range(5000)), "text": texts})

before = held()
for digests in near_duplicates._digests(batches()):
    pass
print(held() - before)
"""


def test_workers_hold_little_after_looking_for_near_duplicates():
    ran = subprocess.run([sys.executable, "-c", GROUPING], env=os.environ, capture_output=True, text=True, check=True)
    assert int(ran.stdout) < 32
