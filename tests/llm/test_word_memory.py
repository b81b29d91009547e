"""Memory that stays behind in a process which has numbered the words of texts."""

from __future__ import annotations

import subprocess
import sys

_MEASURE = """
import tracemalloc
import pyarrow as pa
from epitally.llm.words import hashed_words, window_hashes
texts = pa.array(["some words " * 40_000] * 8)
tracemalloc.start()
words, _ = hashed_words(texts)
window_hashes(words[:1000], 4)
del words, _
print(tracemalloc.get_traced_memory()[0])
"""


def test_numbering_words_leaves_little_memory_behind():
    done = subprocess.run([sys.executable, "-c", _MEASURE], capture_output=True, text=True, check=True)
    assert int(done.stdout) < 12 << 20
