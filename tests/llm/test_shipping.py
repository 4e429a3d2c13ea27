import pickle
import subprocess
import sys

from tickloom.llm.jobs import BYTE_VOCABULARY
from tickloom.llm.shipping import broadcast_with_code
from tickloom.llm.tokenization import ByteBpe, resolve_vocabulary_path

ISOLATED_WORKER_SCRIPT = """
import pickle, sys, pyarrow
sys.modules["tickloom"] = None
print(pickle.load(sys.stdin.buffer).encode(pyarrow.array([b"Hello world"])).values.tolist())
"""


def test_broadcast_value_works_on_worker_without_package_installed(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "broadcast", pickle.dumps)
    payload = broadcast_with_code(
        spark, ByteBpe(resolve_vocabulary_path(BYTE_VOCABULARY))
    )
    worker = subprocess.run(
        [sys.executable, "-c", ISOLATED_WORKER_SCRIPT],
        input=payload,
        capture_output=True,
        timeout=120,
    )
    assert worker.stdout.strip() == b"[15496, 995]", worker.stderr
